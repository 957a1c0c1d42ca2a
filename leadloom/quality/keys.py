"""Find campaign keys with no matching send, suggest repairs and measure their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.measures import money_sum, zero_if_null, ratio
from leadloom.functions.text import normalize
from leadloom.operators.fuzzy import find_fuzzy_matches
from leadloom.operators.reshape import union_by_name, top_n_per_group
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage
from leadloom.operators.tally import aggregate_activity
from leadloom.plans.activity import all_activity
from leadloom.plans.cleaning import Dataset

_UTM_CAMPAIGN_PATTERN = "[?&]utm_campaign=([^&#]*)"
_CHARACTERS_PER_EDIT = 6


def unattributed_keys(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate activity for keys with no matching send, which campaign reports omit. Null keys are always included."""
    date_range_aggs = {"first_seen": (F.min, "day"), "last_seen": (F.max, "day")}
    key_totals = aggregate_activity(
        all_activity(leads, invoices), ["utm_key"], also=date_range_aggs
    ).fillna(0, "revenue")
    return key_totals.join(sends.select("utm_key").distinct(), "utm_key", "left_anti")


def _distinct_non_empty_keys(df: DataFrame) -> DataFrame:
    return df.select("utm_key").filter(F.col("utm_key") != "").distinct()


def typo_matches(unmatched: DataFrame, sends: DataFrame) -> DataFrame:
    """Return each unmatched key's nearest campaign key within edit distance 2, and the number of tied candidates."""
    by_distance = (
        find_fuzzy_matches(
            unmatched.select("utm_key").filter(F.col("utm_key") != ""),
            stage(_distinct_non_empty_keys(sends)),
        )
        .groupBy(F.col("text").alias("utm_key"), "distance")
        .agg(F.min("known").alias("suggested_key"), F.count("*").alias("candidates"))
    )
    nearest = top_n_per_group(by_distance, ["utm_key"], ["distance"], 1, "closeness")
    return nearest.select("utm_key", "suggested_key", "distance", "candidates")


def link_matches(unmatched: DataFrame, sends: DataFrame) -> DataFrame:
    """Return unmatched rows whose key is a URL with a known `utm_campaign`, extracted as `suggested_key`."""
    extracted_key = normalize(
        F.try_url_decode(F.regexp_extract("utm_key", _UTM_CAMPAIGN_PATTERN, 1))
    )
    links = unmatched.filter(F.col("utm_key").rlike(_UTM_CAMPAIGN_PATTERN)).withColumn(
        "suggested_key", extracted_key
    )
    return lookup_join(
        links,
        _distinct_non_empty_keys(sends).toDF("suggested_key"),
        ["suggested_key"],
        "left_semi",
    )


def suggest_key_repairs(unmatched: DataFrame, sends: DataFrame) -> DataFrame:
    """Return a `suggested_key` for each unambiguous match: a pasted URL, or a typo with a single nearest campaign.

    Two edits can turn one short word into another, so typos are limited to one edit per `_CHARACTERS_PER_EDIT`
    characters. Keys with different numbers, such as the year, are different campaigns regardless of edit distance.
    """
    nearest = typo_matches(
        unmatched.filter(~F.col("utm_key").rlike(_UTM_CAMPAIGN_PATTERN)), sends
    ).filter("candidates = 1")
    key_nums, match_nums = (
        F.regexp_extract_all(key, F.lit("[0-9]+"), 0)
        for key in ("utm_key", "suggested_key")
    )
    typos = nearest.filter(
        (F.col("distance") * _CHARACTERS_PER_EDIT <= F.length("suggested_key"))
        & (key_nums == match_nums)
    )
    return union_by_name([link_matches(unmatched, sends), typos]).select(
        "utm_key", "suggested_key"
    )


def repaired_campaign_results(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Recompute results for campaigns that gain activity from `suggest_key_repairs`.

    A lead already attributed to the correct key does not count as recovered.
    """
    activity = all_activity(leads, invoices)
    unmatched = stage(
        _distinct_non_empty_keys(activity).join(
            _distinct_non_empty_keys(sends), "utm_key", "left_anti"
        )
    )
    is_repaired = F.col("suggested_key").isNotNull()
    with_suggestions = lookup_join(
        activity, stage(suggest_key_repairs(unmatched, sends)), ["utm_key"], "left"
    )
    results = aggregate_activity(
        with_suggestions.withColumn("utm_key", F.coalesce("suggested_key", "utm_key")),
        ["utm_key"],
        leads_where={"own_leads": ~is_repaired},
        also={
            "gains": (F.max, is_repaired),
            "moved_revenue": (F.sum, F.when(is_repaired, F.col("amount"))),
        },
    )
    costs = sends.groupBy("utm_key").agg(money_sum("cost").alias("cost"))
    revenue = zero_if_null("revenue")
    recovered_revenue = zero_if_null("moved_revenue")
    return costs.join(results.filter("gains"), "utm_key").select(
        "utm_key",
        "cost",
        "lead",
        (F.col("lead") - F.col("own_leads")).alias("recovered_leads"),
        revenue.alias("revenue"),
        recovered_revenue.alias("recovered_revenue"),
        ratio(revenue - recovered_revenue, "cost").alias("reported_roas"),
        ratio(revenue, "cost").alias("repaired_roas"),
    )


def run_unattributed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List campaign keys on leads and invoices that match no send, with their unattributed results."""
    return unattributed_keys(*Dataset(spark, data_dir).sheets)


def _stage_unattributed_keys(data: Dataset) -> DataFrame:
    return stage(unattributed_keys(*data.sheets).select("utm_key", "lead", "revenue"))


def run_utm_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended campaign for each mistyped key."""
    data = Dataset(spark, data_dir)
    unmatched = _stage_unattributed_keys(data)
    return typo_matches(unmatched, data.sends).join(unmatched, "utm_key")


def run_pasted_link_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the campaign from each URL pasted in place of a campaign name."""
    data = Dataset(spark, data_dir)
    return link_matches(_stage_unattributed_keys(data), data.sends).select(
        "utm_key", "suggested_key", "lead", "revenue"
    )


def run_repaired_campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each affected campaign's leads, revenue and ROAS after repairing typos and pasted URLs."""
    return repaired_campaign_results(*Dataset(spark, data_dir).sheets)

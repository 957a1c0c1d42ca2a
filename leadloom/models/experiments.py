"""Measure incremental campaign lift against randomised holdout groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.analytics.attribution import purchases_by_phone
from leadloom.functions.dates import utc_date
from leadloom.functions.measures import Z_95, ratio
from leadloom.functions.text import normalize, phone_id
from leadloom.operators.asof import as_of_join
from leadloom.operators.reshape import union_by_name
from leadloom.operators.staging import with_columns_no_pushdown
from leadloom.plans.cleaning import Dataset


def campaign_holdout_lift(
    invoices: DataFrame, messages: DataFrame, holdouts: DataFrame, days: int = 28
) -> DataFrame:
    """Count buyers within `days` and estimate incremental buyers per campaign, with a 95% confidence interval.

    Only campaigns with both a treatment and a holdout group are included. A person's conversion window starts at the
    first message, or when it would have been sent. Holdout members who were messaged anyway stay in the holdout group
    (intention to treat), because only the assignment is random.
    """
    normalized_holdouts = holdouts.withColumns(
        {"utm_key": normalize("utm_campaign_name"), "phone": phone_id("phone")}
    )
    assignments = union_by_name(
        [
            messages.select("utm_key", "phone", "sent_at"),
            normalized_holdouts.select("utm_key", "phone", "withheld_at"),
        ]
    )
    first_day = utc_date(F.coalesce(F.min("withheld_at"), F.min("sent_at")))
    participants = (
        with_columns_no_pushdown(
            assignments, utm_key=F.col("utm_key"), phone=F.col("phone")
        )
        .dropna(subset=["utm_key", "phone"])
        .groupBy("utm_key", "phone")
        .agg(
            first_day.alias("first_day"),
            (F.count("withheld_at") > 0).alias("is_withheld"),
        )
        .dropna()
        .withColumn("last_day", F.date_add("first_day", days - 1))
    )
    outcomes = as_of_join(
        participants,
        purchases_by_phone(invoices),
        ["phone"],
        "last_day",
        "invoice_date",
        "left",
        messages,
    )
    has_converted = F.col("invoice_date") >= F.col("first_day")
    counts = (
        F.count_if(condition).alias(name)
        for group, in_group in (
            ("messaged", ~F.col("is_withheld")),
            ("withheld", F.col("is_withheld")),
        )
        for name, condition in (
            (group, in_group),
            (f"{group}_buyers", in_group & has_converted),
        )
    )
    expected_buyers = F.col("messaged") * ratio("withheld_buyers", "withheld")
    uplift = F.col("messaged_buyers") - expected_buyers
    margin = (
        Z_95
        * F.col("messaged")
        * F.sqrt(_rate_variance("messaged") + _rate_variance("withheld"))
    )
    estimates = {
        "incremental_buyers": uplift,
        "incremental_low": uplift - margin,
        "incremental_high": uplift + margin,
    }
    campaign_counts = (
        outcomes.groupBy("utm_key")
        .agg(*counts)
        .filter(F.least("messaged", "withheld") > 0)
    )
    return campaign_counts.withColumns(
        {**estimates, "lift": ratio(uplift, expected_buyers)}
    )


def _rate_variance(group: str) -> Column:
    """Return the variance of a group's conversion rate.

    Adds one buyer and one non-buyer (Agresti-Caffo) to avoid zero variance for a group with no buyers.
    """
    adjusted_size = F.col(group) + 2
    rate = (F.col(f"{group}_buyers") + 1) / adjusted_size
    return rate * (1 - rate) / adjusted_size


def run_campaign_holdout_lift(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Measure each campaign's incremental buyers against its randomised holdout group."""
    data = Dataset(spark, data_dir)
    return campaign_holdout_lift(
        data.invoices, data.messages, data.raw("campaign_holdouts"), days
    )

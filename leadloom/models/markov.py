"""Multi-touch channel attribution using removal effects in a Markov chain of customer journeys."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.analytics.attribution import purchases_by_phone
from leadloom.functions.dates import utc_date
from leadloom.functions.measures import zero_if_null, ratio, sum_where
from leadloom.operators.chains import expected_visits
from leadloom.operators.reshape import union_by_name
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage
from leadloom.operators.timeline import Timeline
from leadloom.periods import MESSAGE_LOG_START
from leadloom.plans.cleaning import Dataset, deduplicate_messages, filter_known_phones

_CONVERSION_STATE = "bought"


def count_journey_transitions(
    invoices: DataFrame, messages: DataFrame, since: date
) -> DataFrame:
    """Count transitions between consecutive read messages, up to each recipient's first purchase on or after `since`.

    `steps` counts transitions from `previous` (null at the start of a journey) to `channel`, split by `converted`.
    Rows flagged `any_previous` are subtotals over `previous`; their `paths` counts journeys containing the channel.
    """
    purchases = purchases_by_phone(invoices).filter(F.col("invoice_date") >= since)
    first_purchases = purchases.groupBy("phone").agg(
        F.min("invoice_date").alias("bought_on")
    )
    read_messages = filter_known_phones(
        messages.dropna(subset=["sent_at", "read_at", "channel"])
    )
    converted = F.col("bought_on").isNotNull()
    journey_messages = lookup_join(
        read_messages, first_purchases, ["phone"], "left", keys_like=messages
    ).filter(~converted | (utc_date("sent_at") <= F.col("bought_on")))
    touchpoints = deduplicate_messages(
        journey_messages, "phone", "sent_at", "channel", converted.alias("converted")
    )
    transitions_by_phone = (
        Timeline(messages, "phone", "sent_at", "message_id")
        .with_previous(touchpoints, "previous", F.col("channel"))
        .groupBy("phone", "converted", "channel", "previous")
        .count()
    )
    grouping_sets = [["converted", "channel", "previous"], ["converted", "channel"]]
    return transitions_by_phone.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (F.grouping("previous") == 1).alias("any_previous"),
        F.sum("count").alias("steps"),
        F.count_distinct("phone").alias("paths"),
    )


def markov_channel_attribution(
    invoices: DataFrame, messages: DataFrame, since: date
) -> DataFrame:
    """Compute each channel's removal effect (the share of conversions lost without it) and attributed conversions."""
    counts = stage(count_journey_transitions(invoices, messages, since))
    steps = counts.filter(~F.col("any_previous"))
    converted_steps = F.when(F.col("converted"), F.col("steps")).otherwise(0)
    outgoing = steps.filter(F.col("previous").isNotNull())
    # Conversions ending at a channel equal its incoming minus outgoing transitions in converting journeys.
    metric_dfs = [
        counts.filter("any_previous").select(
            "channel", "paths", "steps", converted_steps.alias("conversions")
        ),
        outgoing.select(
            F.col("previous").alias("channel"), (-converted_steps).alias("conversions")
        ),
    ]
    aliases = {"paths": "paths", "steps": "visits", "conversions": "conversions"}
    channels = (
        union_by_name(metric_dfs)
        .groupBy("channel")
        .agg(*(F.sum(name).alias(alias) for name, alias in aliases.items()))
    )
    channels = stage(channels.withColumn("source", _channel_state("channel")))
    channel_edges = outgoing.select(
        _channel_state("previous").alias("source"),
        _channel_state("channel").alias("target"),
        "steps",
    )
    conversion_edges = channels.select(
        "source",
        F.lit(_CONVERSION_STATE).alias("target"),
        F.col("conversions").alias("steps"),
    )
    transitions = (
        channel_edges.union(conversion_edges)
        .join(channels, "source")
        .withColumn("value", F.col("steps") / F.col("visits"))
    )

    # `visits / returns` is the expected number of journeys reaching a channel; each converts with probability `chance`.
    visit_stats = (
        expected_visits(transitions)
        .groupBy("source")
        .agg(
            sum_where(F.col("target") == F.col("source"), "value").alias("returns"),
            sum_where(F.col("target") == _CONVERSION_STATE, "value").alias("chance"),
        )
    )
    lost_conversions = F.col("visits") / F.col("returns") * F.col("chance")
    channel_losses = stage(
        channels.join(visit_stats, "source").withColumn("lost", lost_conversions)
    )
    conversions, total_lost = channel_losses.agg(
        zero_if_null(F.sum("conversions")), zero_if_null(F.sum("lost"))
    ).first()
    return channel_losses.select(
        "channel",
        "paths",
        ratio("lost", F.lit(conversions)).alias("removal_effect"),
        (ratio("lost", F.lit(total_lost)) * F.nullifzero(F.lit(conversions))).alias(
            "attributed_conversions"
        ),
    )


def _channel_state(channel_col: str) -> Column:
    return F.concat(F.lit("read on "), channel_col)


def run_markov_channel_attribution(
    spark: SparkSession, data_dir: str, since: date = MESSAGE_LOG_START
) -> DataFrame:
    """Attribute purchases to channels in proportion to their removal effects."""
    data = Dataset(spark, data_dir)
    return markov_channel_attribution(data.invoices, data.messages, since)

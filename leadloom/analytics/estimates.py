"""Estimates from mergeable sketches, which shuffle a few kilobytes per group instead of every id or value."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.analytics.messaging import message_counts, sent_messages
from leadloom.functions.buckets import daypart_label, daypart_order
from leadloom.functions.dates import MICROS_PER_SECOND, month_of, utc_date, utc_hour
from leadloom.functions.measures import money_sum, zero_if_null
from leadloom.functions.text import display_name
from leadloom.operators.staging import with_columns_no_pushdown
from leadloom.plans.activity import all_activity, filter_dated_with_channel, purchases
from leadloom.plans.cleaning import Dataset, deduplicate_messages, filter_known_phones
from leadloom.storage.warehouse import Warehouse

# 2^14 buckets give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_monthly_leads_and_sales(leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Estimate leads and sales per month and channel, with exact revenue. A null month or channel marks a total."""
    sketches = (
        filter_dated_with_channel(all_activity(leads, invoices))
        .groupBy("month", "channel")
        .agg(
            F.hll_sketch_agg("lead_id", SKETCH_BITS).alias("leads"),
            F.hll_sketch_agg("sale_key", SKETCH_BITS).alias("sales"),
            F.sum("amount").alias("amount"),
        )
    )
    return sketches.cube("month", "channel").agg(
        _estimate_hll_union("leads").alias("lead_estimate"),
        _estimate_hll_union("sales").alias("sale_estimate"),
        zero_if_null(money_sum("amount")).alias("revenue"),
    )


def _estimate_hll_union(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def daily_reach_summaries(messages: DataFrame) -> DataFrame:
    """Compute exact message counts and HLL sketches of recipients and readers per day and channel.

    Duplicates don't affect a sketch, so the sketches are built directly from the scan without deduplication.
    """
    # Wrap the join key in a struct so that the join is null-safe on channel.
    group_key = F.struct(utc_date("sent_at").alias("day"), "channel").alias("cell")
    valid_messages = filter_known_phones(sent_messages(messages))
    sketches = valid_messages.groupBy(group_key).agg(
        F.hll_sketch_agg("phone", SKETCH_BITS).alias("reached"),
        F.hll_sketch_agg(F.when(F.col("is_read"), F.col("phone")), SKETCH_BITS).alias(
            "readers"
        ),
    )
    return (
        message_counts(valid_messages, group_key)
        .join(sketches, "cell")
        .select("cell.*", "sent_count", "reached", "readers")
    )


def reach_rollup(summaries: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly reach using only the output of `daily_reach_summaries`."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": month_of("day"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "channel")
        .agg(
            F.sum("sent_count").alias("sent_count"),
            _estimate_hll_union("reached").alias("reach_estimate"),
            _estimate_hll_union("readers").alias("reader_estimate"),
        )
    )


def approx_channel_overlap(messages: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes per month and channel pair, joining only Theta sketches."""
    audience_sketches = (
        filter_known_phones(
            sent_messages(messages).filter(F.col("channel").isNotNull())
        )
        .groupBy(month_of(utc_date("sent_at")).alias("month"), "channel")
        .agg(F.theta_sketch_agg("phone", SKETCH_BITS))
    )
    channel_pairs = audience_sketches.toDF("month", "channel_a", "a").join(
        audience_sketches.toDF("month", "channel_b", "b"), "month"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return channel_pairs.filter(F.col("channel_a") < F.col("channel_b")).select(
        "month",
        "channel_a",
        "channel_b",
        union_size.alias("either_estimate"),
        intersection_size.alias("both_estimate"),
    )


def _approx_quantiles(
    value_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return a named quantile per `probabilities` entry. All share one aggregate, so Spark builds a single sketch."""
    quantiles = F.percentile_approx(
        value_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [
        quantiles[index].cast("double").alias(name)
        for index, name in enumerate(probabilities)
    ]


def approx_read_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of the send-to-read delay in seconds, per channel and send daypart."""
    delay_seconds = (
        F.unix_micros("read_at") - F.unix_micros("sent_at")
    ) / MICROS_PER_SECOND
    daypart = daypart_order(utc_hour("sent_at"))
    read_messages = messages.filter(F.col("read_at") >= F.col("sent_at"))
    return (
        deduplicate_messages(
            read_messages,
            "channel",
            daypart.alias("daypart"),
            delay_seconds.alias("delay"),
        )
        .groupBy("channel", daypart_label(F.col("daypart")).alias("time_bucket"))
        .agg(
            F.count("*").alias("read_count"),
            *_approx_quantiles(
                "delay", {f"p{p}_seconds": p / 100 for p in (50, 90, 99)}
            ),
        )
    )


def approx_days_to_sale_quantiles(invoices: DataFrame) -> DataFrame:
    """Estimate quantiles of days from lead to invoice per purchased brand, excluding lines that predate their lead."""
    return (
        with_columns_no_pushdown(
            purchases(invoices), lag=F.datediff("invoice_date", "created_date")
        )
        .filter(F.col("lag") >= 0)
        .groupBy(display_name("invoice_brand_name").alias("brand"))
        .agg(
            F.count("*").alias("line_count"),
            *_approx_quantiles(
                "lag", {f"p{p}_days": p / 100 for p in (25, 50, 75, 95)}
            ),
        )
    )


def run_approx_monthly_leads_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate leads and sales per month and channel, with totals."""
    dataset = Dataset(spark, data_dir)
    return approx_monthly_leads_and_sales(dataset.leads, dataset.invoices)


def run_approx_reach_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store compact summaries per day and channel, then roll them up into daily, weekly and monthly reach estimates."""
    summaries = daily_reach_summaries(Dataset(spark, data_dir).messages)
    return reach_rollup(Warehouse(spark, output_dir).store("daily_reach", summaries))


def run_approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly audience overlap for each pair of channels."""
    return approx_channel_overlap(Dataset(spark, data_dir).messages)


def run_approx_read_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long recipients take to read a message."""
    return approx_read_delay_quantiles(Dataset(spark, data_dir).messages)


def run_approx_days_to_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time from lead to invoice per brand."""
    return approx_days_to_sale_quantiles(Dataset(spark, data_dir).invoices)

"""Message log analytics: send-time optimization, message frequency and send sheet reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.buckets import DAYPARTS, daypart_label, daypart_order
from leadloom.functions.dates import MICROS_PER_HOUR, utc_date, utc_hour
from leadloom.functions.measures import zero_if_null, ratio, wilson_lower_bound
from leadloom.functions.text import format_phone
from leadloom.operators.reshape import top_n_per_group
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import with_columns_no_pushdown
from leadloom.operators.tally import count_distinct_ids
from leadloom.operators.timeline import Timeline
from leadloom.plans.cleaning import Dataset, deduplicate_messages, filter_known_phones
from leadloom.plans.heatmap import SLOT, read_counts, send_slot

# A recipient with this many consecutive unread messages is considered disengaged.
MIN_STREAK = 5
OPTED_OUT = "opted_out"


def sent_messages(messages: DataFrame) -> DataFrame:
    """Return the log rows with a non-null `sent_at`."""
    return messages.filter(F.col("sent_at").isNotNull())


def message_counts(messages: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute `sent_count` and `read_count` per group, counting each message once even if it has duplicate log rows."""
    return count_distinct_ids(
        messages,
        group_keys,
        "message_id",
        sent_count=F.lit(True),
        read_count=F.col("is_read"),
    )


def best_send_slots(messages: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each channel's top weekday and hour slots, ranked by the Wilson lower bound of the read rate."""
    slot_stats = (
        message_counts(sent_messages(messages), "channel", *send_slot())
        .filter(F.col("read_count") > 0)
        .withColumn("read_rate", ratio("read_count", "sent_count"))
        .withColumn(
            "score", wilson_lower_bound(F.col("read_rate"), F.col("sent_count"))
        )
    )
    top_slots = top_n_per_group(
        slot_stats, ["channel"], [F.desc("score"), *SLOT], top_n, "slot_rank"
    )
    return top_slots.select(
        "channel", "slot_rank", *SLOT, "sent_count", "read_count", "read_rate", "score"
    )


def summarize_recipient_reads(messages: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute each phone's daypart with the most reads, plus `agg_exprs`. Expects deduplicated messages.

    Ties go to the earliest daypart. `time_bucket` and `time_order` are null for phones with no reads.
    """
    daypart = F.when(F.col("read_at").isNotNull(), daypart_order(utc_hour("read_at")))
    reads_by_daypart = F.array(
        *(
            F.count_if(F.col("daypart") == order)
            for order in range(1, len(DAYPARTS) + 1)
        )
    )
    has_read = F.col("bucket_reads") > 0
    return (
        messages.withColumn("daypart", daypart)
        .groupBy("phone")
        .agg(reads_by_daypart.alias("reads"), *agg_exprs)
        .withColumn("bucket_reads", F.array_max("reads"))
        .withColumn(
            "time_order",
            F.when(
                has_read, F.array_position("reads", F.col("bucket_reads")).cast("int")
            ),
        )
        .withColumn("time_bucket", F.when(has_read, daypart_label(F.col("time_order"))))
        .drop("reads")
    )


def recipient_best_daypart(messages: DataFrame) -> DataFrame:
    """Return the daypart with the most reads for each recipient with at least one read. Ties go to the earliest."""
    agg_exprs = {
        "read_count": F.count("read_at"),
        "sent_count": F.count("*"),
        "last_read_at": F.max("read_at"),
    }
    deduplicated = deduplicate_messages(
        filter_known_phones(messages), "phone", "read_at"
    )
    recipient_stats = summarize_recipient_reads(
        deduplicated, *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return recipient_stats.filter(F.col("read_count") > 0).select(
        format_phone("phone").alias("phone"),
        "time_bucket",
        "time_order",
        "bucket_reads",
        *agg_exprs,
    )


def message_fatigue(
    messages: DataFrame, lookback_hours: int = 168, max_count: int = 10
) -> DataFrame:
    """Compute read rates by the recipient's message count in the preceding `lookback_hours`, capped at `max_count`."""
    timeline = Timeline(messages, "phone", "sent_at", "message_id")
    deduplicated = deduplicate_messages(
        filter_known_phones(sent_messages(messages)),
        "phone",
        "sent_at",
        "channel",
        "is_read",
    )
    return (
        timeline.with_recent_count(
            deduplicated, "prior_messages", lookback_hours * MICROS_PER_HOUR, max_count
        )
        .groupBy("channel", "prior_messages")
        .agg(
            *read_counts(),
            F.avg(F.col("is_read").cast("int")).alias("read_rate"),
            F.count_distinct("phone").alias("recipients"),
        )
    )


def send_log_reconciliation(sends: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile each campaign's manually entered send sheet counts with the message log, over the log's date range."""
    logged_sends = sent_messages(messages)
    start_date, end_date = (
        logged_sends.select(utc_date(agg_fn("sent_at"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    sheet_counts = (
        sends.filter(
            F.col("sent_date").between(start_date, end_date)
            & F.col("utm_key").isNotNull()
        )
        .groupBy("utm_key")
        .agg(
            zero_if_null(F.sum("sent")).alias("sheet_sent"),
            F.sum("open_count").alias("sheet_opened"),
        )
    )
    campaign_messages = with_columns_no_pushdown(
        logged_sends, utm_key=F.col("utm_key")
    ).filter(F.col("utm_key").isNotNull())
    log_counts = message_counts(campaign_messages, "utm_key").toDF(
        "utm_key", "log_sent", "log_read"
    )
    status = (
        F.when(F.col("log_sent").isNull(), "sheet_only")
        .when(F.col("sheet_sent").isNull(), "log_only")
        .when(F.col("sheet_sent") == F.col("log_sent"), "match")
        .otherwise("mismatch")
    )
    return sheet_counts.join(log_counts, "utm_key", "full").select(
        "utm_key",
        *(
            zero_if_null(name).alias(name)
            for name in ("sheet_sent", "log_sent", "sheet_opened", "log_read")
        ),
        (zero_if_null("sheet_sent") - zero_if_null("log_sent")).alias("difference"),
        status.alias("status"),
    )


def messages_after_opt_out(
    messages: DataFrame, error_code: str = OPTED_OUT
) -> DataFrame:
    """Count messages per campaign and channel sent after the recipient's first opt-out error on that channel."""
    recipient_keys = ["phone", "channel"]
    valid_messages = filter_known_phones(sent_messages(messages))
    opt_outs = (
        valid_messages.filter(F.col("error_code") == error_code)
        .groupBy(*recipient_keys)
        .agg(F.min("sent_at").alias("since"))
    )
    sent_after_opt_out = lookup_join(
        valid_messages, opt_outs, recipient_keys, keys_like=messages
    ).filter(F.col("sent_at") > F.col("since"))
    return (
        deduplicate_messages(
            sent_after_opt_out, "utm_key", *recipient_keys, "sent_at", "delivered_at"
        )
        .groupBy("utm_key", "channel")
        .agg(
            F.count("*").alias("sent_count"),
            F.count("delivered_at").alias("delivered_count"),
            F.count_distinct("phone").alias("recipients"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def run_best_send_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three weekday and hour slots per channel."""
    return best_send_slots(Dataset(spark, data_dir).messages)


def run_recipient_best_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daypart in which each recipient most often reads messages."""
    return recipient_best_daypart(Dataset(spark, data_dir).messages)


def run_message_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the read rate varies with the number of messages received in the preceding week."""
    return message_fatigue(Dataset(spark, data_dir).messages)


def run_send_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the send sheet's message counts with the log."""
    dataset = Dataset(spark, data_dir)
    return send_log_reconciliation(dataset.sends, dataset.messages)


def run_messages_after_opt_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns that messaged recipients after they had opted out."""
    return messages_after_opt_out(Dataset(spark, data_dir).messages)

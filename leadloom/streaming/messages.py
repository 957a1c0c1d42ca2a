"""Streaming jobs over the message log: read rates, delivery monitoring, click matching and a suppression list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom.analytics.messaging import MIN_STREAK, sent_messages
from leadloom.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, SECONDS_PER_DAY
from leadloom.functions.measures import ratio
from leadloom.functions.text import format_phone
from leadloom.operators.reshape import union_by_name
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import staged
from leadloom.plans.cleaning import (
    clean_messages,
    deduplicate_messages,
    filter_known_phones,
)
from leadloom.plans.heatmap import slot_read_rates
from leadloom.storage.keyed import KeyedTable, hash_layout, range_layout
from leadloom.storage.warehouse import Batch
from leadloom.streaming.copies import deduplicate_stream
from leadloom.streaming.runner import StreamTarget, feed

HEATMAP = "live_send_time_heatmap"
DELIVERY_WINDOWS = "live_delivery_windows"
CLICKS = "live_clicks"
CLICK_MESSAGES = "live_click_messages"
WAITING_CLICKS = "live_waiting_clicks"
STREAKS = "live_unread_streaks"
TAILS = "live_unread_tails"


def start_send_time_heatmap(
    message_log: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain `live_send_time_heatmap`. It has at most 169 rows and is fully overwritten on each batch."""
    messages = clean_messages(message_log).select("message_id", "sent_at", "is_read")
    deduplicated = deduplicate_stream(messages, ["message_id"], target.copies_within)
    return target.fill_table(
        HEATMAP,
        slot_read_rates(deduplicated).drop("hour_label", "time_order"),
        "complete",
    )


def start_delivery_windows(
    message_log: DataFrame,
    target: StreamTarget,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain `live_delivery_windows`, upserting a window whenever late data arrives for it."""
    outcomes = {
        "delivered_count": "delivered_at",
        "read_count": "read_at",
        "failed_count": "error_code",
    }
    flags = (F.col(source).isNotNull().alias(name) for name, source in outcomes.items())
    messages = sent_messages(message_log).select(
        "message_id", "sent_at", "channel", *flags
    )
    windows = (
        deduplicate_stream(messages, ["message_id"], target.copies_within)
        .groupBy(F.window("sent_at", length, slide), "channel")
        .agg(
            F.count("*").alias("sent_count"),
            *(F.count_if(name).alias(name) for name in outcomes),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "channel",
            "sent_count",
            *outcomes,
            ratio("delivered_count", "sent_count").alias("delivery_rate"),
            ratio("read_count", "sent_count").alias("read_rate"),
        )
    )
    layout = range_layout(F.unix_seconds("window_start"), 7 * SECONDS_PER_DAY)
    windows_table = KeyedTable(target.warehouse.table(DELIVERY_WINDOWS), layout)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        windows_table.upsert(batch_df, ["window_start", "channel"], batch)

    return target.start(DELIVERY_WINDOWS, windows, "update", write_batch)


def start_click_matching(
    message_log: DataFrame,
    message_receipts: DataFrame,
    target: StreamTarget,
    within_hours: int = 24,
) -> StreamingQuery:
    """Append to `live_clicks` each distinct click within `within_hours` of its message's send, in any arrival order.

    Late data must not be dropped, so a stream-stream join would need unbounded state for both sides. Instead, each
    message is stored once in `live_click_messages`, unmatched clicks are buffered in `live_waiting_clicks` until
    their message arrives, and each batch reads only the message id ranges that it references.
    """
    table_names = (CLICK_MESSAGES, WAITING_CLICKS, CLICKS)
    layout = range_layout("message_id", target.ids_per_partition)
    seen_messages, pending, matched = (
        KeyedTable(target.warehouse.table(name), layout) for name in table_names
    )
    messages = clean_messages(message_log).select(
        "message_id", "utm_key", "channel", "sent_at"
    )
    click_receipts = message_receipts.filter(F.col("receipt_type") == "clicked")
    clicks = click_receipts.select(
        "message_id", F.col("event_at").alias("clicked_at")
    ).dropna()
    is_click = F.col("clicked_at").isNotNull()
    delay = F.unix_micros("clicked_at") - F.unix_micros("sent_at")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        def read_existing(table: KeyedTable) -> DataFrame:
            return table.near(batch_df) if table.table.exists() else batch_df.limit(0)

        batch_messages = batch_df.filter(~is_click).select(*messages.columns).distinct()
        seen_messages.append(
            batch_messages.join(
                read_existing(seen_messages), "message_id", "left_anti"
            ),
            batch,
        )
        unmatched = (
            union_by_name([batch_df.filter(is_click), read_existing(pending)])
            .select(*clicks.columns)
            .distinct()
        )
        message_lookup = read_existing(seen_messages).withColumn("found", F.lit(True))
        with staged(
            lookup_join(
                unmatched, message_lookup, ["message_id"], "left", keys_like=batch_df
            )
        ) as joined:
            clicks_in_window = joined.filter(
                delay.between(0, within_hours * MICROS_PER_HOUR)
            ).drop("found")
            new_clicks = clicks_in_window.join(
                read_existing(matched), clicks.columns, "left_anti"
            )
            matched.append(
                new_clicks.withColumn(
                    "seconds_to_click", F.floor(delay / MICROS_PER_SECOND)
                ),
                batch,
            )
            pending.rewrite(
                batch_df,
                lambda _: joined.filter(F.col("found").isNull()).select(
                    *clicks.columns
                ),
                batch,
            )

    return target.start(
        CLICKS, union_by_name([messages, clicks]), "append", write_batch
    )


def start_unread_streaks(
    message_log: DataFrame, target: StreamTarget, min_streak: int = MIN_STREAK
) -> StreamingQuery:
    """Maintain `live_unread_streaks`, the phone numbers whose last `min_streak` or more messages are unread.

    A late read event can break a streak at any point, so each phone's full tail (its last read message and all
    later ones) must be retained. Tails are unbounded, so they are stored as rows in `live_unread_tails` rather than
    as one state value per phone.
    """
    layout = hash_layout("phone", target.partitions)
    tails, streaks = (
        KeyedTable(target.warehouse.table(name), layout) for name in (TAILS, STREAKS)
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        tails.merge(batch_df, _trailing_messages, batch)
        with staged(
            _unread_streaks(tails.matching(batch_df.select("phone")))
        ) as updated_streaks:
            streaks.upsert(
                updated_streaks,
                ["phone"],
                batch,
                keep=f"streak_length >= {min_streak:d}",
            )

    with_known_phone = filter_known_phones(clean_messages(sent_messages(message_log)))
    messages = with_known_phone.select(
        "message_id", format_phone("phone").alias("phone"), "sent_at", "is_read"
    )
    return target.start(STREAKS, messages, "append", write_batch)


def _trailing_messages(messages: DataFrame) -> DataFrame:
    sort_key = F.struct("sent_at", "message_id")
    last_reads = (
        messages.filter("is_read")
        .groupBy("phone")
        .agg(F.max(sort_key).alias("last_read"))
    )
    with_last_read = lookup_join(messages, last_reads, ["phone"], "left")
    in_tail = F.col("last_read").isNull() | (sort_key >= F.col("last_read"))
    return deduplicate_messages(
        with_last_read.filter(in_tail), "phone", "sent_at", "is_read"
    )


def _unread_streaks(tails: DataFrame) -> DataFrame:
    unread_sent_at = F.when(~F.col("is_read"), F.col("sent_at"))
    return tails.groupBy("phone").agg(
        F.count(unread_sent_at).alias("streak_length"),
        F.min(unread_sent_at).alias("streak_start"),
        F.max(unread_sent_at).alias("last_sent_at"),
        F.max("is_read").alias("ever_read"),
    )


def run_stream_send_time_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the message log into the live send-time heatmap."""
    return feed(
        spark, data_dir, output_dir, start_send_time_heatmap, "message_log"
    ).read(HEATMAP)


def run_stream_delivery_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the message log into delivery and read rates over sliding one-hour windows."""
    return feed(
        spark, data_dir, output_dir, start_delivery_windows, "message_log"
    ).read(DELIVERY_WINDOWS)


def run_stream_click_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream messages and receipts, and store each click joined to its message."""
    return feed(
        spark,
        data_dir,
        output_dir,
        start_click_matching,
        "message_log",
        "message_receipts",
    ).read(CLICKS)


def run_stream_unread_streaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the message log into the live list of recipients who have stopped reading."""
    return feed(spark, data_dir, output_dir, start_unread_streaks, "message_log").read(
        STREAKS
    )

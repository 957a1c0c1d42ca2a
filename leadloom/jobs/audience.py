"""Audience selection for the next send: recipients, channel, send time and exclusion reasons."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.analytics.attribution import purchases_by_phone
from leadloom.analytics.messaging import (
    MIN_STREAK,
    OPTED_OUT,
    summarize_recipient_reads,
    sent_messages,
)
from leadloom.functions.dates import utc_date
from leadloom.functions.text import format_phone
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage, staged
from leadloom.periods import AS_OF
from leadloom.plans.cleaning import Dataset, deduplicate_messages, filter_known_phones
from leadloom.storage.warehouse import Warehouse

SEND_LISTS = "send_lists"
LEFT_OUT = "send_exclusions"
SEND = "send"


@dataclass(frozen=True)
class ContactPolicy:
    """Suppress recipients for `buyer_days` after a purchase, and after `message_limit` messages in `limit_days`."""

    as_of: date
    buyer_days: int = 30
    limit_days: int = 7
    message_limit: int = 3

    def in_last(self, days: int, day: Column) -> Column:
        return day.between(self.as_of - timedelta(days=days - 1), self.as_of)


def next_send_audience(
    invoices: DataFrame, messages: DataFrame, policy: ContactPolicy
) -> DataFrame:
    """Return each messaged phone's best eligible `channel`, `time_bucket` with the most reads, and send `decision`."""
    opted_out = F.col("error_code").eqNullSafe(OPTED_OUT).alias("opted_out")
    reached = F.coalesce("delivered_at", "read_at").isNotNull().alias("reached")
    with_phone = filter_known_phones(messages)
    deduped = stage(
        deduplicate_messages(
            with_phone, "phone", "channel", "sent_at", "read_at", reached, opted_out
        )
    )

    sort_key = F.struct("sent_at", "message_id")
    last_read = F.max(
        F.when(F.col("read_at").isNotNull() & F.col("sent_at").isNotNull(), sort_key)
    ).alias("last_read")
    recent_count = F.count_if(
        policy.in_last(policy.limit_days, utc_date("sent_at"))
    ).alias("recent_messages")
    read_stats = stage(summarize_recipient_reads(deduped, last_read, recent_count))
    unread_streaks = (
        lookup_join(
            sent_messages(deduped),
            read_stats.select("phone", "last_read"),
            ["phone"],
            keys_like=deduped,
        )
        .filter(F.col("last_read").isNull() | (sort_key > F.col("last_read")))
        .groupBy("phone")
        .agg(F.count("*").alias("unread_streak"))
    )
    recent_purchases = purchases_by_phone(invoices).filter(
        policy.in_last(policy.buyer_days, F.col("invoice_date"))
    )
    recipients = read_stats
    for features in (
        _select_best_channels(deduped),
        unread_streaks,
        recent_purchases.groupBy("phone").agg(F.count("*").alias("recent_purchases")),
    ):
        recipients = recipients.join(features, "phone", "left")
    decision = (
        F.when(F.col("channel").isNull(), "no_channel")
        .when(F.col("recent_purchases") > 0, "recent_buyer")
        .when(F.col("recent_messages") >= policy.message_limit, "message_limit")
        .when(F.col("unread_streak") >= MIN_STREAK, "not_reading")
        .otherwise(SEND)
    )
    return recipients.select(
        format_phone("phone").alias("phone"),
        "channel",
        "time_bucket",
        decision.alias("decision"),
    )


def _select_best_channels(messages: DataFrame) -> DataFrame:
    """Select the channel with the highest read rate per phone, among those with a delivery or read and no opt-out."""
    rank_key = F.struct(
        -F.count("read_at") / F.count("*"), -F.count("*"), "channel"
    ).alias("standing")
    return (
        messages.filter(F.col("channel").isNotNull())
        .groupBy("phone", "channel")
        .agg((F.max("reached") & ~F.max("opted_out")).alias("usable"), rank_key)
        .filter("usable")
        .groupBy("phone")
        .agg(F.min("standing")["channel"].alias("channel"))
    )


def store_audience(audience: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `send_lists` (partitioned by channel) and `send_exclusions`, and return the union of both tables."""
    # Channel is free text, so partition names combine a slug with a hash that keeps similar spellings from colliding.
    slug = F.substring(F.regexp_replace("channel", "[^A-Za-z0-9]+", "_"), 1, 40)
    partition_key = F.concat(slug, F.lit("-"), F.hex(F.xxhash64("channel")))
    with staged(audience) as decisions:
        exclusions = warehouse.store(
            LEFT_OUT, decisions.filter(F.col("decision") != SEND)
        )
        return (
            warehouse.table(SEND_LISTS)
            .replace(decisions.filter(F.col("decision") == SEND), partition_key)
            .union(exclusions)
        )


def run_next_send_audience(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    buyer_days: int = ContactPolicy.buyer_days,
    limit_days: int = ContactPolicy.limit_days,
    message_limit: int = ContactPolicy.message_limit,
) -> DataFrame:
    """Store the next send list for each channel, plus a separate table of exclusions and their reasons."""
    data = Dataset(spark, data_dir)
    policy = ContactPolicy(as_of, buyer_days, limit_days, message_limit)
    return store_audience(
        next_send_audience(data.invoices, data.messages, policy),
        Warehouse(spark, output_dir),
    )

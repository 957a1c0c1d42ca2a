"""Models for per-message read probability and campaign-adjusted read rates by send slot."""

from datetime import UTC, date, datetime, time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.analytics.messaging import message_counts, sent_messages
from leadloom.functions.measures import zero_if_null
from leadloom.models.logistic import (
    PRIOR_STDDEV,
    NUM_HASH_FEATURES,
    fit_logistic,
    with_probability,
)
from leadloom.operators.gram import gram_matrix
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage
from leadloom.plans.cleaning import Dataset, deduplicate_messages
from leadloom.plans.heatmap import SLOT, send_slot

_HOURS = 24
_SLOTS = 7 * _HOURS


def message_read_model(
    messages: DataFrame,
    score_from: date,
    num_campaign_buckets: int = 256,
    num_features: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Predict the read probability of messages sent on or after `score_from`, training on earlier messages.

    Fits a logistic regression on channel, weekday and hour. Campaigns are included as hash buckets so that a large
    campaign does not confound the send slot effect. The log-odds are then adjusted by a per-recipient random effect,
    estimated from the residuals with a single Newton step, which needs only an aggregation.
    """
    campaign_bucket = F.pmod(F.xxhash64("utm_key"), num_campaign_buckets).alias(
        "campaign_group"
    )
    label = F.col("is_read").cast("int").alias("label")
    is_new = (F.col("sent_at") >= datetime.combine(score_from, time(), UTC)).alias(
        "is_new"
    )
    deduplicated = stage(
        deduplicate_messages(
            sent_messages(messages),
            *send_slot(),
            campaign_bucket,
            "channel",
            "phone",
            label,
            is_new,
        )
    )
    feature_cols = [*SLOT, "campaign_group", "channel"]
    model = fit_logistic(
        deduplicated.filter(~F.col("is_new")), feature_cols, num_features
    )
    # Score each distinct feature combination rather than each message. The hash provides a non-null join key.
    feature_key = F.xxhash64(*feature_cols).alias("setting")
    baselines = with_probability(
        deduplicated.select(*feature_cols).distinct(), model, "usual"
    ).select(feature_key, "usual")
    with_baseline = lookup_join(
        deduplicated.select("*", feature_key), stage(baselines), ["setting"]
    )

    baseline = F.col("usual")
    log_odds_shift = F.sum(F.col("label") - baseline) / (
        F.sum(baseline * (1 - baseline)) + PRIOR_STDDEV**-2
    )
    recipient_effects = (
        with_baseline.filter(~F.col("is_new"))
        .groupBy("phone")
        .agg(log_odds_shift.alias("shift"))
    )
    odds = baseline / (1 - baseline) * F.exp(zero_if_null("shift"))
    scored = lookup_join(
        with_baseline.filter("is_new"),
        recipient_effects,
        ["phone"],
        "left",
        keys_like=deduplicated,
    )
    return scored.select(
        "message_id", "label", (odds / (1 + odds)).alias("read_probability")
    )


def send_slot_adjusted_read_rate(
    messages: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Estimate each slot's campaign-adjusted read rate using ridge regression on slot and campaign effects.

    Given the slot effects, each campaign's effect has a closed form. Substituting it leaves one equation per slot
    (the Schur complement), so the exact solution takes one pass regardless of the number of campaigns.
    """
    slot_index = (F.col("day_number") - 1) * _HOURS + F.col("hour")
    campaign_slots = stage(
        message_counts(sent_messages(messages), "utm_key", *send_slot())
    ).withColumn("slot", slot_index)
    slot_totals = campaign_slots.groupBy("slot", *SLOT).agg(
        F.sum("sent_count").alias("sent"), F.sum("read_count").alias("read")
    )
    sent_counts, read_counts = np.zeros((2, _SLOTS))
    for row in slot_totals.collect():
        sent_counts[row.slot], read_counts[row.slot] = row.sent, row.read
    mean_rate = read_counts.sum() / max(sent_counts.sum(), 1)

    # Each campaign vector holds the sent count per slot, followed by the total read count.
    scale = F.sqrt(F.col("sent") + penalty)
    campaigns = campaign_slots.groupBy("utm_key").agg(
        F.collect_list(F.struct("slot", "sent_count")).alias("cells"),
        F.sum("sent_count").alias("sent"),
        F.sum("read_count").alias("read"),
    )
    scaled_counts = F.transform(
        F.array_append("cells.sent_count", F.col("read")), lambda count: count / scale
    )
    gram = gram_matrix(
        campaigns, F.array_append("cells.slot", _SLOTS), scaled_counts, _SLOTS + 1
    )
    schur_complement = np.diag(sent_counts) - gram[:_SLOTS, :_SLOTS]
    rhs = read_counts - gram[:_SLOTS, _SLOTS] - mean_rate * schur_complement.sum(axis=1)
    slot_effects = np.linalg.solve(schur_complement + penalty * np.eye(_SLOTS), rhs)
    return slot_totals.select(
        *SLOT,
        F.col("sent").alias("sent_count"),
        (F.col("read") / F.col("sent")).alias("read_rate"),
        F.get(F.lit(mean_rate + slot_effects), F.col("slot")).alias(
            "adjusted_read_rate"
        ),
    )


def run_message_read_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 6, 1)
) -> DataFrame:
    """Predict the read probability of recent messages."""
    return message_read_model(Dataset(spark, data_dir).messages, score_from)


def run_send_slot_adjusted_read_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the read rate by weekday and hour, controlling for campaign mix."""
    return send_slot_adjusted_read_rate(Dataset(spark, data_dir).messages)

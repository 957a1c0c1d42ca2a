"""Send-time heatmap: message read rates by weekday and hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.buckets import (
    daypart_label,
    daypart_order,
    hour_label,
    weekday_name,
)
from leadloom.functions.dates import utc_hour, utc_weekday
from leadloom.functions.measures import percent
from leadloom.plans.cleaning import Dataset

SLOT = ("day_number", "hour")


def send_slot() -> list[Column]:
    """Return the UTC weekday and hour in which a message was sent."""
    return [
        utc_weekday("sent_at").alias("day_number"),
        utc_hour("sent_at").alias("hour"),
    ]


def read_counts() -> list[Column]:
    return [F.count("*").alias("sent_count"), F.count_if("is_read").alias("read_count")]


def slot_read_rates(messages: DataFrame) -> DataFrame:
    """Compute counts and read rates per labelled time slot. Null send times form one group. Supports streaming."""
    time_order = daypart_order(F.col("hour"))
    return (
        messages.groupBy(*send_slot())
        .agg(*read_counts())
        .select(
            weekday_name(F.col("day_number")).alias("day"),
            *SLOT,
            hour_label(F.col("hour")).alias("hour_label"),
            daypart_label(time_order).alias("time_bucket"),
            time_order.alias("time_order"),
            "sent_count",
            "read_count",
            percent(F.col("read_count"), F.col("sent_count")).alias("read_percent"),
        )
    )


def send_time_heatmap(messages: DataFrame) -> DataFrame:
    """Return `slot_read_rates` sorted in display order."""
    return slot_read_rates(messages).orderBy("day_number", "time_order", "hour")


def run_send_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and read messages per weekday and hour."""
    return send_time_heatmap(Dataset(spark, data_dir).messages)

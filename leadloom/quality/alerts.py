"""Anomaly detection on daily lead and sale volumes per channel, to catch issues like stale sheets or broken tagging."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.operators.reshape import forward_fill_days
from leadloom.operators.staging import with_columns_no_pushdown
from leadloom.operators.tally import aggregate_activity
from leadloom.periods import AS_OF
from leadloom.plans.activity import all_activity
from leadloom.plans.cleaning import Dataset

BASELINE_WEEKS = 8


def daily_volume_alerts(
    leads: DataFrame, invoices: DataFrame, as_of: date, threshold: float = 4
) -> DataFrame:
    """Flag days whose distinct lead or sale count deviates from the baseline by more than `threshold` times `spread`.

    The baseline is the median for the same weekday over the previous eight weeks; medians keep one outlier from
    masking the next. Each series starts at its first non-zero count, and missing days are filled with 0. `spread` is
    the median absolute deviation, floored at 1 and at the Poisson standard deviation to avoid false alerts on
    low-variance series.
    """
    series_keys = ["channel", "metric"]
    activity = with_columns_no_pushdown(
        all_activity(leads, invoices), day=F.col("day")
    ).filter(F.col("day") <= as_of)
    counts = aggregate_activity(activity, ["channel", "day"]).unpivot(
        ["channel", "day"], ["lead", "sale"], "metric", "value"
    )
    window = Window.partitionBy(*series_keys).orderBy("day")
    baseline_values = F.array(
        *(
            F.lag("value", 7 * week).over(window)
            for week in range(BASELINE_WEEKS, 0, -1)
        )
    )
    median_abs_deviation = _median(
        F.transform("earlier", lambda value: F.abs(value - F.col("expected")))
    )
    return (
        forward_fill_days(
            counts.filter(F.col("value") > 0),
            series_keys,
            F.lit(as_of),
            zeroed=["value"],
        )
        .withColumn("earlier", baseline_values)
        .filter(F.col("earlier")[0].isNotNull())
        .withColumn("expected", _median(F.col("earlier")))
        .withColumn(
            "spread", F.greatest(median_abs_deviation, F.sqrt("expected"), F.lit(1.0))
        )
        .withColumn("score", (F.col("value") - F.col("expected")) / F.col("spread"))
        .filter(F.abs("score") > threshold)
        .select(
            *series_keys,
            F.col("day").alias("alert_date"),
            "value",
            "expected",
            "spread",
            "score"
        )
        .withColumn("direction", F.when(F.col("score") > 0, "spike").otherwise("drop"))
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    return (
        sorted_values[(BASELINE_WEEKS - 1) // 2] + sorted_values[BASELINE_WEEKS // 2]
    ) / 2


def run_daily_volume_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, threshold: float = 4
) -> DataFrame:
    """Flag days with an anomalous spike or drop in a channel's leads or sales."""
    data = Dataset(spark, data_dir)
    return daily_volume_alerts(data.leads, data.invoices, as_of, threshold)

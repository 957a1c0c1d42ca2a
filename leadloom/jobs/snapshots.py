"""Month-end campaign snapshots that track return on ad spend (ROAS) over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import month_number, month_of, month_start
from leadloom.functions.measures import money_sum, zero_if_null, ratio
from leadloom.operators.reshape import union_by_name
from leadloom.operators.tally import ID_METRICS
from leadloom.periods import AS_OF
from leadloom.plans.activity import (
    all_activity,
    filter_dated_with_key,
    invoice_activity,
)
from leadloom.plans.cleaning import Dataset
from leadloom.storage.warehouse import Warehouse

TABLE = "campaign_snapshots"


def campaign_snapshots(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Return cumulative metrics per UTM key at every month end from its first send through `as_of`.

    All months are computed in one pass: each lead or sale is counted in the month it first appears for its key,
    so every metric is a running sum over that key's months.
    """
    last_month = month_start(as_of + timedelta(days=1), -1)
    dated_sends = sends.dropna(subset=["utm_key", "sent_date"]).withColumn(
        "month", month_of("sent_date")
    )
    months_since_launch = month_number(F.lit(last_month)) - month_number("launch")
    month_spine = (
        dated_sends.groupBy("utm_key")
        .agg(F.min("month").alias("launch"))
        .filter(F.col("launch") <= last_month)
        .withColumn("months_live", F.explode(F.sequence(F.lit(0), months_since_launch)))
        .select(
            "utm_key",
            F.add_months("launch", "months_live").alias("month"),
            "months_live",
        )
    )
    first_seen = (
        filter_dated_with_key(all_activity(leads, invoices))
        .groupBy("utm_key", *ID_METRICS)
        .agg(F.min("month").alias("month"))
    )
    amounts = filter_dated_with_key(invoice_activity(invoices)).select(
        "utm_key", "month", "amount"
    )
    monthly_totals = (
        union_by_name(
            [
                month_spine,
                dated_sends.select("utm_key", "month", "cost"),
                first_seen,
                amounts,
            ]
        )
        .groupBy("utm_key", "month")
        .agg(
            F.max("months_live").alias("months_live"),
            money_sum("cost").alias("cost"),
            F.count("lead_id").alias("lead"),
            F.count("sale_key").alias("sale"),
            money_sum("amount").alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("utm_key").orderBy("month")
    snapshots = monthly_totals.select(
        "utm_key",
        F.last_day("month").alias("snapshot_date"),
        "months_live",
        money_sum("cost", cumulative_window).alias("cost"),
        *(
            F.sum(metric).over(cumulative_window).alias(metric)
            for metric in ID_METRICS.values()
        ),
        zero_if_null(money_sum("revenue", cumulative_window)).alias("revenue"),
    )
    return snapshots.filter(F.col("months_live").isNotNull()).withColumn(
        "roas", ratio("revenue", "cost")
    )


def replace_snapshot(warehouse: Warehouse, dataset: Dataset, month: date) -> None:
    """Compute one month's snapshot and overwrite or add its partition, leaving other partitions untouched."""
    month_end = month_start(month, 1) - timedelta(days=1)
    snapshot = campaign_snapshots(*dataset.sheets, month_end).filter(
        F.col("snapshot_date") == month_end
    )
    warehouse.table(TABLE).replace_partitions(
        snapshot, F.col("snapshot_date"), [month_end.isoformat()]
    )


def run_campaign_roas_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill all month-end snapshots of each campaign's cost and results, one partition per month."""
    snapshots = campaign_snapshots(*Dataset(spark, data_dir).sheets, as_of)
    return (
        Warehouse(spark, output_dir)
        .table(TABLE)
        .replace(snapshots, F.col("snapshot_date"))
    )

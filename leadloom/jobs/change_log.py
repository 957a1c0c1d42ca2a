"""Change log of the published metrics that a refresh modified, used to trace restated values."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.jobs.sends import SendsTable
from leadloom.operators.reshape import union_by_name
from leadloom.operators.staging import stage
from leadloom.plans.campaign import campaign_anchor
from leadloom.plans.cleaning import (
    Dataset,
    clean_campaigns,
    clean_leads,
    typed_invoices,
)
from leadloom.plans.monthly import monthly_channel_kpi
from leadloom.session import run_concurrently
from leadloom.sources.sheets import accepted_rows
from leadloom.storage.warehouse import Warehouse

CHANGE_LOG = "refresh_change_log"
METRICS = ("cost", "lead", "sale", "revenue")
# Values are considered equal within half a cent, or within a billionth of the larger magnitude.
ABSOLUTE_TOLERANCE = 0.005
RELATIVE_TOLERANCE = 1e-9

# Tracked reports: name -> (plan, key columns).
_REPORTS = {
    "campaign_anchor": (campaign_anchor, ["utm_key"]),
    "monthly_channel_kpi": (monthly_channel_kpi, ["crm_month", "crm_channel"]),
}


def diff_metrics(
    old_df: DataFrame, new_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return one row per key and metric that differs between two versions of a report. Key matching is null-safe.

    If a key exists in only one version, all its metrics are reported as "added" or "removed".
    """
    is_new = F.col("is_new")
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    combined = union_by_name(
        [
            old_df.withColumn("is_new", F.lit(False)),
            new_df.withColumn("is_new", F.lit(True)),
        ]
    )
    metrics = combined.select(
        *key_columns, is_new, *(F.col(name).cast("double") for name in METRICS)
    )
    change_type = (
        F.when(F.min(is_new), "added")
        .when(F.max(is_new), "changed")
        .otherwise("removed")
    )
    paired = (
        metrics.unpivot([*key_columns, "is_new"], list(METRICS), "metric", "value")
        .groupBy(*key_columns, "metric")
        .agg(
            change_type.alias("change_type"),
            F.max(F.when(~is_new, F.col("value"))).alias("old_value"),
            F.max(F.when(is_new, F.col("value"))).alias("new_value"),
        )
    )
    tolerance = F.greatest(
        F.lit(ABSOLUTE_TOLERANCE),
        RELATIVE_TOLERANCE * F.greatest(F.abs(old_value), F.abs(new_value)),
    )
    differs = (old_value.isNull() != new_value.isNull()) | (
        F.abs(new_value - old_value) > tolerance
    )
    return paired.filter((F.col("change_type") != "changed") | differs)


def log_changes(
    warehouse: Warehouse,
    old_sheets: Sequence[DataFrame],
    new_sheets: Sequence[DataFrame],
) -> DataFrame:
    """Write each report to `<name>_old` and `<name>_new`, and their differences to `refresh_change_log`.

    The log is fully overwritten, so rerunning the same refresh does not create duplicate entries.
    """
    writes = [
        partial(warehouse.store, f"{name}_{version}", plan(*sheets))
        for name, (plan, _) in _REPORTS.items()
        for version, sheets in (("old", old_sheets), ("new", new_sheets))
    ]
    run_concurrently(warehouse.spark, writes)

    def diff_report(name: str, key_columns: list[str]) -> DataFrame:
        old_df, new_df = (
            warehouse.read(f"{name}_{version}") for version in ("old", "new")
        )
        return diff_metrics(old_df, new_df, key_columns).withColumn(
            "table_name", F.lit(name)
        )

    change_log = union_by_name(
        diff_report(name, key_columns) for name, (_, key_columns) in _REPORTS.items()
    )
    all_key_columns = (
        column for _, key_columns in _REPORTS.values() for column in key_columns
    )
    change_log = change_log.select(
        "table_name",
        *all_key_columns,
        "metric",
        "change_type",
        "old_value",
        "new_value",
    )
    return warehouse.store(CHANGE_LOG, change_log)


def run_refresh_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the campaign and monthly metrics that change when later sheet exports are ingested."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    lines = dataset.raw("sheet_lines")
    sends = SendsTable(warehouse)
    sends.start(dataset.raw("campaign_raw"))
    sends.upsert(lines)
    leads = dataset.raw("leads_raw").unionByName(
        stage(accepted_rows(lines, "leads", keep=()))
    )
    invoices = dataset.raw("invoice_raw").unionByName(
        stage(accepted_rows(lines, "invoices", keep=()))
    )
    refreshed_sheets = (
        clean_campaigns(sends.read()),
        clean_leads(leads),
        typed_invoices(invoices),
    )
    return log_changes(warehouse, dataset.sheets, refreshed_sheets)

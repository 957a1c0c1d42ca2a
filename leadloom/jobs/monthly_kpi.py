"""Incrementally refresh the monthly channel report, recomputing only the months with new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.jobs.batches import split_into_batches
from leadloom.operators.staging import stage
from leadloom.operators.tally import ID_METRICS
from leadloom.plans.activity import all_activity, filter_dated_with_channel
from leadloom.plans.cleaning import Dataset, clean_leads, typed_invoices
from leadloom.plans.monthly import channel_kpis, monthly_results, monthly_sends
from leadloom.sources.sheets import accepted_rows
from leadloom.storage.warehouse import Batch, Warehouse, list_partitions


class IncrementalMonthlyKpi:
    """The `monthly_kpi` table, partitioned by month.

    Distinct counts are not additive, so the five input columns are also stored in an activity table with the same
    partitioning. Each batch is appended to it, and only the affected months are read and re-aggregated.
    """

    def __init__(self, warehouse: Warehouse):
        self._report = warehouse.table("monthly_kpi")
        self._activity = warehouse.table("monthly_kpi_activity")
        self._sends = warehouse.table("monthly_kpi_sends")

    def start(self, sends: DataFrame, leads: DataFrame, invoices: DataFrame) -> None:
        """Build the full report from the cleaned sheets. Sends are not updated after this initial load."""
        self._sends.create(monthly_sends(sends))
        self._activity.create(_select_kpi_inputs(leads, invoices), F.col("month"))
        self._report.create(self._kpis(self._activity.read()), F.col("crm_month"))

    def add(self, leads: DataFrame, invoices: DataFrame, batch: Batch) -> None:
        """Ingest cleaned rows for any month. Each write skips already applied batches, so retries are idempotent."""
        if self._report.has_applied(batch):
            return
        new_activity = stage(_select_kpi_inputs(leads, invoices))
        months = list_partitions(new_activity, F.col("month"))
        self._activity.append(new_activity, F.col("month"), batch)
        self._report.replace_partitions(
            self._kpis(self._activity.read(months)), F.col("crm_month"), months, batch
        )

    def read(self) -> DataFrame:
        return self._report.read()

    def _kpis(self, activity: DataFrame) -> DataFrame:
        return channel_kpis(monthly_results(activity), self._sends.read())


def _select_kpi_inputs(leads: DataFrame, invoices: DataFrame) -> DataFrame:
    return filter_dated_with_channel(all_activity(leads, invoices)).select(
        "month", "channel", *ID_METRICS, "amount"
    )


def run_monthly_kpi_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly channel report, then ingest leads and invoices from later exports in batches."""
    dataset = Dataset(spark, data_dir)
    report = IncrementalMonthlyKpi(Warehouse(spark, output_dir))
    report.start(*dataset.sheets)
    for batch, lines in split_into_batches(
        dataset.raw("sheet_lines"), "exported_at", "backlog"
    ):
        report.add(
            clean_leads(accepted_rows(lines, "leads")),
            typed_invoices(accepted_rows(lines, "invoices")),
            batch,
        )
    return report.read().select(
        "crm_month", "crm_channel", "lead", "sale", "revenue", "cost", "roas"
    )

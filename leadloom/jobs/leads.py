"""The current state of each lead, from the lead sheet and the CRM's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.text import normalize
from leadloom.jobs.batches import split_into_batches
from leadloom.plans.cleaning import Dataset, is_deletion
from leadloom.storage.keyed import KeyedTable, range_layout
from leadloom.storage.warehouse import Batch, Warehouse

_STATE_COLUMNS = ("lead_status", "lead_sub_status", "lead_brand", "utm_key")


def lead_latest_state(leads: DataFrame) -> DataFrame:
    """Return the latest record for each lead, breaking ties deterministically by the greatest state values."""
    aggregated = (
        leads.filter(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(
            F.max(F.struct("lead_updated_at", *_STATE_COLUMNS)).alias("latest"),
            F.min("lead_date").alias("first_lead_date"),
            F.count("*").alias("row_count"),
        )
    )
    latest_columns = (f"latest.{name}" for name in (*_STATE_COLUMNS, "lead_updated_at"))
    return aggregated.select("lead_id", *latest_columns, "first_lead_date", "row_count")


class CurrentLeadsTable:
    """The `current_leads` table, which tolerates late, duplicate and out-of-order changes.

    Each row stores the timestamp and ID of its latest change, and deleted leads are retained as tombstones. Merging
    keeps the latest change per lead, so the result is independent of how the feed is split into batches.
    """

    def __init__(self, warehouse: Warehouse):
        self._leads = KeyedTable(
            warehouse.table("current_leads"), range_layout("lead_id")
        )

    def start(self, leads: DataFrame) -> None:
        """Initialize the table from the lead sheet. Its rows have a null `change_id`, so feed changes win timestamp ties."""
        cdc_defaults = [
            F.lit(None).cast("bigint").alias("change_id"),
            F.lit(False).alias("deleted"),
        ]
        latest = lead_latest_state(leads).select(
            "lead_id", "lead_updated_at", *cdc_defaults, *_STATE_COLUMNS
        )
        self._leads.create(latest, keys_like=leads)

    def merge(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Upsert change feed records. Changes older than the stored record have no effect."""
        updates = changes.withColumn("utm_key", normalize("final_utm_campaign")).select(
            "lead_id",
            F.col("changed_at").alias("lead_updated_at"),
            "change_id",
            is_deletion().alias("deleted"),
            *_STATE_COLUMNS,
        )
        self._leads.merge(updates, _get_latest_per_lead, batch)

    def read(self) -> DataFrame:
        """Return non-deleted leads, with the `origin` of each row: "sheet" or "feed"."""
        origin = (
            F.when(F.col("change_id").isNull(), "sheet")
            .otherwise("feed")
            .alias("origin")
        )
        return (
            self._leads.table.read()
            .filter(~F.col("deleted"))
            .select("lead_id", *_STATE_COLUMNS, "lead_updated_at", origin)
        )


def _get_latest_per_lead(edits: DataFrame) -> DataFrame:
    latest_edit = F.max(
        F.struct("lead_updated_at", "change_id", "deleted", *_STATE_COLUMNS)
    )
    return (
        edits.groupBy("lead_id")
        .agg(latest_edit.alias("edit"))
        .select("lead_id", "edit.*")
    )


def run_lead_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lead sheet, keeping the latest state of each lead."""
    return lead_latest_state(Dataset(spark, data_dir).leads)


def run_lead_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize `current_leads` from the lead sheet, then merge the change feed in batches."""
    dataset = Dataset(spark, data_dir)
    current_leads = CurrentLeadsTable(Warehouse(spark, output_dir))
    current_leads.start(dataset.leads)
    for batch, changes in split_into_batches(
        dataset.raw("lead_changes"), "changed_at", "backlog"
    ):
        current_leads.merge(changes, batch)
    return current_leads.read()

"""Upsert restated and new sends from sheet exports into the sends table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.reshape import top_n_per_group
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import staged
from leadloom.session import shuffle_partitions
from leadloom.sources.schemas import SENDS
from leadloom.sources.sheets import LINE_KEY, accepted_rows
from leadloom.sources.tables import read_table
from leadloom.storage.keyed import KeyedTable, hash_layout
from leadloom.storage.warehouse import Warehouse

# Sort key that orders lines across all exports from oldest to newest.
_EXPORT_LINE_COLUMNS = ("exported_at", *LINE_KEY)
_EXPORT_LINE_TYPE = "struct<exported_at: timestamp, export_id: bigint, line_no: bigint>"


class SendsTable:
    """The `sends` table. Upserted rows are versioned by export line, so stale or replayed exports have no effect."""

    def __init__(self, warehouse: Warehouse):
        self._sends = KeyedTable(
            warehouse.table("sends"),
            hash_layout("send_code", shuffle_partitions(warehouse.spark)),
        )

    def start(self, raw_sends: DataFrame) -> None:
        """Initialize the table with all rows of the send sheet, including duplicates."""
        self._sends.create(
            raw_sends.withColumns(
                {"origin": F.lit("kept"), "line": F.lit(None).cast(_EXPORT_LINE_TYPE)}
            )
        )

    def upsert(self, lines: DataFrame) -> None:
        """Upsert the latest export line for each send code, replacing all stored rows with that code."""
        exported = accepted_rows(lines, "sends", keep=_EXPORT_LINE_COLUMNS).filter(
            F.col("send_code").isNotNull()
        )
        versioned = exported.select(
            *SENDS.fieldNames(), F.struct(*_EXPORT_LINE_COLUMNS).alias("line")
        )
        with staged(versioned.withColumn("origin", F.lit("inserted"))) as updates:
            self._sends.merge(updates, _apply_restatements)

    def read(self) -> DataFrame:
        """Return the sends with the `origin` of each row: "kept", "replaced" or "inserted"."""
        return self._sends.table.read().drop("line")


def _apply_restatements(rows: DataFrame) -> DataFrame:
    is_from_export = F.col("line").isNotNull()
    latest = top_n_per_group(
        rows.filter(is_from_export), ["send_code"], [F.desc("line")], 1, "recency"
    )
    sheet_codes = rows.filter(F.col("origin") != "inserted").select(
        "send_code", F.lit(True).alias("on_sheet")
    )
    origin = F.when(F.col("on_sheet"), "replaced").otherwise("inserted")
    upserted = latest.join(sheet_codes.distinct(), "send_code", "left").withColumn(
        "origin", origin
    )
    unchanged = lookup_join(
        rows.filter(~is_from_export),
        latest.select("send_code"),
        ["send_code"],
        "left_anti",
    )
    return unchanged.union(upserted.select(*unchanged.columns))


def run_send_restatement_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the send sheet, then upsert restated and new sends from later exports."""
    sends = SendsTable(Warehouse(spark, output_dir))
    sends.start(read_table(spark, data_dir, "campaign_raw"))
    sends.upsert(read_table(spark, data_dir, "sheet_lines"))
    return sends.read()

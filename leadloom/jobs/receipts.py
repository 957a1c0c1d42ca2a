"""Merge the provider's late-arriving delivery, read, click and failure receipts into the stored message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadloom.jobs.batches import split_into_batches
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import staged
from leadloom.plans.cleaning import deduplicate_messages
from leadloom.sources.schemas import RECEIPTS
from leadloom.sources.tables import read_table
from leadloom.storage.keyed import KeyedTable, range_layout
from leadloom.storage.warehouse import Batch, Warehouse, empty_dataframe

# Receipt type -> the timestamp column it populates. The source log contains only the first two.
RECEIPT_COLUMNS = {
    "delivered": "delivered_at",
    "read": "read_at",
    "clicked": "clicked_at",
    "failed": "failed_at",
}
_LOG_TIMESTAMP_COLUMNS = ("delivered_at", "read_at")
_REJECTS_SCHEMA = StructType([*RECEIPTS, StructField("reason", StringType())])


class MessagesTable:
    """The `messages` table, with invalid receipts quarantined in `receipt_rejects`.

    The table is range-partitioned by message ID. Most receipts refer to recent messages, so a batch reads and
    rewrites few partitions. Each event keeps its earliest timestamp, so receipt order and redelivery don't matter.
    """

    def __init__(self, warehouse: Warehouse, ids_per_partition: int | None = None):
        self._messages = KeyedTable(
            warehouse.table("messages"), range_layout("message_id", ids_per_partition)
        )
        self._rejects = KeyedTable(
            warehouse.table("receipt_rejects"),
            range_layout("receipt_id", ids_per_partition),
        )

    def start(self, log_df: DataFrame) -> None:
        """Initialize the table from the deduplicated message log and create an empty rejects table."""
        self._rejects.create(empty_dataframe(log_df.sparkSession, _REJECTS_SCHEMA))
        self._messages.create(_prepare_message_log(log_df), keys_like=log_df)

    def add(self, log_df: DataFrame, batch: Batch) -> None:
        """Append messages from a later export, skipping those already stored."""
        self._messages.append(
            _prepare_message_log(log_df).join(
                self._messages.near(log_df), "message_id", "left_anti"
            ),
            batch,
        )

    def check(self, receipts: DataFrame) -> DataFrame:
        """Validate receipts, adding a rejection `reason` that is null for valid rows."""
        messages = self._messages.matching(receipts.select("message_id"))
        send_times = messages.select(
            "message_id", "sent_at", F.lit(True).alias("known")
        )
        reason = (
            F.when(F.col("known").isNull(), "unknown message")
            .when(F.col("event_at").isNull(), "no event time")
            .when(F.col("event_at") < F.col("sent_at"), "before the send")
        )
        joined = lookup_join(receipts, send_times, ["message_id"], "left")
        return joined.select(*RECEIPTS.fieldNames(), reason.alias("reason"))

    def merge(self, receipts: DataFrame, batch: Batch) -> None:
        """Apply a batch of receipts. Invalid ones are quarantined once and cleared if they are valid on redelivery."""
        if self._messages.table.has_applied(batch):
            return
        with staged(self.check(receipts)) as checked:
            self._rejects.upsert(
                checked, ["receipt_id"], batch, keep="reason is not null"
            )
            valid_receipts = checked.filter(
                F.col("reason").isNull() & F.col("receipt_type").isin(*RECEIPT_COLUMNS)
            )
            self._messages.rewrite(
                valid_receipts,
                lambda messages: _apply_receipts(messages, valid_receipts),
                batch,
            )

    def read(self) -> DataFrame:
        """Return one row per message; `changed` flags those whose delivery or read time differs from the source log."""
        return self._messages.table.read()


def _prepare_message_log(log_df: DataFrame) -> DataFrame:
    null_timestamps = {
        name: F.lit(None).cast("timestamp")
        for name in RECEIPT_COLUMNS.values()
        if name not in _LOG_TIMESTAMP_COLUMNS
    }
    return deduplicate_messages(
        log_df, "channel", "sent_at", *_LOG_TIMESTAMP_COLUMNS
    ).withColumns({**null_timestamps, "changed": F.lit(False)})


def _apply_receipts(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    earliest_by_type = (
        F.min(F.when(F.col("receipt_type") == kind, F.col("event_at"))).alias(kind)
        for kind in RECEIPT_COLUMNS
    )
    merged_timestamps = {
        name: F.least(name, kind) for kind, name in RECEIPT_COLUMNS.items()
    }
    changed = F.col("changed")
    for name in _LOG_TIMESTAMP_COLUMNS:
        changed |= ~merged_timestamps[name].eqNullSafe(F.col(name))
    joined = messages.join(
        receipts.groupBy("message_id").agg(*earliest_by_type), "message_id", "left"
    )
    return joined.withColumns({"changed": changed, **merged_timestamps}).select(
        *messages.columns
    )


def run_message_receipt_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the message log, then merge the receipts in batches."""
    messages = MessagesTable(Warehouse(spark, output_dir))
    messages.start(read_table(spark, data_dir, "message_log"))
    for batch, receipts in split_into_batches(
        read_table(spark, data_dir, "message_receipts"), "received_at", "backlog"
    ):
        messages.merge(receipts, batch)
    return messages.read()

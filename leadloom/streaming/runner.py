"""Run streaming queries that write to the warehouse with exactly-once semantics.

Sheet rows can arrive months late and exports overlap, so these streams never drop late data. State is therefore
long-lived and kept in RocksDB or in warehouse tables, where it can exceed executor memory.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadloom.operators.staging import staged
from leadloom.session import shuffle_partitions, temporary_settings
from leadloom.sources.schemas import TABLES
from leadloom.storage.warehouse import Batch, Warehouse

# Maximum input size per micro-batch. It also bounds how much data a hot key can send to one task at a time.
MICRO_BATCH_BYTES = 16 << 30
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class StreamTarget:
    """Sink and runtime settings for a stream. Its checkpoint is stored in the warehouse, next to its output tables.

    Without a trigger `interval` such as "1 minute", the stream processes the available data and stops.
    `state_partitions` is fixed on the first run and defaults to the session's shuffle partitions. If duplicate
    messages only arrive within a known period, `copies_within` (such as "30 days") lets the message aggregations
    evict older ids from their deduplication state. Tables that are range-partitioned by id derive their range width
    from the first batch, unless `ids_per_partition` is set.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None
    copies_within: str | None = None
    ids_per_partition: int | None = None

    @property
    def partitions(self) -> int:
        return self.state_partitions or shuffle_partitions(self.warehouse.spark)

    def fill_table(self, name: str, df: DataFrame, output_mode: str) -> StreamingQuery:
        """Start or resume a stream into the table `name`. Mode "append" adds rows; "complete" overwrites the table."""
        table = self.warehouse.table(name)
        write_table = {"append": table.append, "complete": table.replace}[output_mode]

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            if table.has_applied(batch):
                # A retried batch must still be evaluated for Spark to commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_table(batch_df, batch=batch)

        return self._start(name, df, output_mode, write_batch)

    def start(
        self, name: str, df: DataFrame, output_mode: str, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Start or resume a stream with a custom `write_batch`, which receives the same `Batch` on a retry.

        Each micro-batch is fully materialized once, however often `write_batch` reads it.
        """

        def write_staged(batch_df: DataFrame, batch: Batch) -> None:
            with staged(batch_df) as staged_df:
                write_batch(staged_df, batch)

        return self._start(name, df, output_mode, write_staged)

    def _start(
        self, name: str, df: DataFrame, output_mode: str, write_batch: BatchWriter
    ) -> StreamingQuery:
        writer = (
            df.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation", (self.warehouse.root / "_checkpoints" / name).path
            )
            .trigger(
                **(
                    {"processingTime": self.interval}
                    if self.interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, Batch(name, batch_id))
            )
        )
        settings = {
            **_STATE_STORE,
            "spark.sql.shuffle.partitions": str(self.partitions),
        }
        with temporary_settings(df.sparkSession, settings):
            return writer.start()


def read_landing_folder(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving in a landing folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        .parquet(folder)
    )


def feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    start_query: Callable[..., StreamingQuery],
    *tables: str,
) -> Warehouse:
    """Run a streaming query over all available data in the given input tables, and return its warehouse.

    Subsequent runs with the same `output_dir` process only the files added since the previous run.
    """
    target = StreamTarget(Warehouse(spark, output_dir))
    # Use a glob pattern so the path can match either a single file or a folder.
    streams = (
        read_landing_folder(spark, f"{data_dir}/{{{name}}}.parquet", TABLES[name])
        for name in tables
    )
    start_query(*streams, target).awaitTermination()
    return target.warehouse

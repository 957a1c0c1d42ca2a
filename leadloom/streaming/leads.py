"""Live counts of leads by status from the CRM's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom.functions.text import normalize
from leadloom.operators.staging import staged
from leadloom.plans.campaign import LEAD_STATUSES
from leadloom.plans.cleaning import is_deletion
from leadloom.storage.keyed import KeyedTable, hash_layout, range_layout
from leadloom.storage.warehouse import Batch
from leadloom.streaming.runner import StreamTarget, feed

STATUS_COUNTS = "live_lead_status_counts"
LEAD_STATES = "live_lead_states"
_OTHER = "other"
_COUNT_COLUMNS = tuple(f"{status}_lead" for status in ("total", *LEAD_STATUSES, _OTHER))


def start_lead_status_counts(
    lead_changes: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain `live_lead_status_counts`, and store each lead's latest change in `live_lead_states`.

    For each lead in a batch, its previous state is subtracted from the counts and its current state is added, so
    the counts never need a full recompute. These two tables are the stream's only state.
    """
    counts = KeyedTable(
        target.warehouse.table(STATUS_COUNTS), hash_layout("utm_key", target.partitions)
    )
    states = KeyedTable(
        target.warehouse.table(LEAD_STATES),
        range_layout("lead_id", target.ids_per_partition),
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        previous = (
            states.matching(batch_df.select("lead_id"))
            if states.table.exists()
            else batch_df.limit(0)
        )
        current = _latest_change_per_lead(batch_df.unionByName(previous))
        # Commit the counts first: if the job fails between the two writes, the retry skips them and writes the states.
        with staged(
            _sum_counts_by_campaign(
                _count_deltas(current, 1).union(_count_deltas(previous, -1))
            )
        ) as deltas:
            counts.merge(
                deltas,
                lambda df: _sum_counts_by_campaign(df).filter(F.col("total_lead") > 0),
                batch,
            )
        states.merge(batch_df, _latest_change_per_lead, batch)

    status = normalize("lead_status")
    utm_key = normalize("final_utm_campaign").alias("utm_key")
    status_category = F.when(
        ~is_deletion(), F.when(status.isin(*LEAD_STATUSES), status).otherwise(_OTHER)
    )
    changes = lead_changes.select(
        "lead_id", "changed_at", "change_id", utm_key, status_category.alias("status")
    )
    return target.start(STATUS_COUNTS, changes, "append", write_batch)


def _latest_change_per_lead(changes: DataFrame) -> DataFrame:
    latest_change = F.max(F.struct("changed_at", "change_id", "utm_key", "status"))
    return (
        changes.groupBy("lead_id")
        .agg(latest_change.alias("change"))
        .select("lead_id", "change.*")
    )


def _count_deltas(states: DataFrame, sign: int) -> DataFrame:
    """Return each lead's count deltas (`sign` 1 adds, -1 retracts). Deleted leads have null status and are skipped."""
    status_deltas = (
        F.when(F.col("status") == status, sign).otherwise(0).alias(f"{status}_lead")
        for status in (*LEAD_STATUSES, _OTHER)
    )
    return states.filter(F.col("status").isNotNull()).select(
        "utm_key", F.lit(sign).alias("total_lead"), *status_deltas
    )


def _sum_counts_by_campaign(df: DataFrame) -> DataFrame:
    return df.groupBy("utm_key").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def run_stream_lead_status_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the change feed into live counts of open, qualified and unqualified leads."""
    return feed(
        spark, data_dir, output_dir, start_lead_status_counts, "lead_changes"
    ).read(STATUS_COUNTS)

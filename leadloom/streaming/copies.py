"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    df: DataFrame, key_cols: list[str] | None = None, state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream on `key_cols`, or on all columns by default. Only those columns are kept in state.

    With `state_ttl`, a key expires that long after it arrived. The watermark uses processing time rather than
    event time, so old events are never dropped as late data.
    """
    if not state_ttl:
        return df.dropDuplicates(key_cols)
    watermarked = df.withColumn("_arrived_at", F.current_timestamp()).withWatermark(
        "_arrived_at", state_ttl
    )
    return watermarked.dropDuplicatesWithinWatermark(key_cols or df.columns).drop(
        "_arrived_at"
    )

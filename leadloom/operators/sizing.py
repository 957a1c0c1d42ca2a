"""Size checks that let operators choose between a simple plan and one for large, skewed data."""

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, derived from input file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame, share: float = 1.0) -> bool:
    """Whether the rows are within a share of spark.sql.autoBroadcastJoinThreshold, which any one task may hold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= share * threshold

"""Mergeable quantile sketches represented as DataFrames (DDSketch; Masson, Rim and Lee, VLDB 2019).

A sketch counts values in geometrically growing bins, so every quantile is accurate to within `RELATIVE_ERROR` and the
full range of doubles needs a bounded number of rows. Merging sums the counts, so the result is independent of order and
partitioning, and sketches stored by earlier runs can be merged too.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BIN = -(2**31)


def build_quantile_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of a non-negative column for each group, as (`bin`, `count`) rows. Nulls are ignored."""
    bin_index = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(_BIN_GROWTH_FACTOR))
    ).otherwise(_ZERO_BIN)
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, bin_index.cast("int").alias("bin"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `group_cols` values by summing their bin counts."""
    return sketches.groupBy(*group_cols, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch with its total `count` and a quantile column for each name in `probabilities`.

    Each quantile is the smallest bin value whose cumulative fraction is at least the given probability.
    """
    group_window = Window.partitionBy(*group_cols)
    cdf = sketches.withColumn(
        "share",
        F.sum("count").over(group_window.orderBy("bin"))
        / F.sum("count").over(group_window),
    )
    bin_value = 2 * F.pow(F.lit(_BIN_GROWTH_FACTOR), "bin") / (1 + _BIN_GROWTH_FACTOR)
    quantile_cols = (
        F.min(F.when(F.col("share") >= p, bin_value)).alias(name)
        for name, p in probabilities.items()
    )
    return cdf.groupBy(*group_cols).agg(F.sum("count").alias("count"), *quantile_cols)

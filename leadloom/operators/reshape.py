"""Reshaping operators: union, unpivot, top N per group and forward fill."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_metrics(
    metrics: Mapping[str, Sequence[Column | None]],
    order_col: str,
    label_col: str,
    value_cols: Sequence[str],
    value_type: str,
) -> Column:
    """Build a generator expression that emits one row per metric, with its 1-based position, label and values.

    Unlike a union of one query per metric, this scans the input only once.
    """
    structs = (
        F.struct(
            F.lit(position),
            F.lit(name),
            *(F.lit(value).cast(value_type) for value in metric_values),
        )
        for position, (name, metric_values) in enumerate(metrics.items(), start=1)
    )
    fields = ", ".join(
        [
            f"{order_col} int",
            f"{label_col} string",
            *(f"{name} {value_type}" for name in value_cols),
        ]
    )
    return F.inline(F.array(*structs).cast(f"array<struct<{fields}>>"))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit on the map side, so a large group shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def forward_fill_days(
    df: DataFrame, series_cols: Sequence[str], last_day: Column, zeroed: Sequence[str]
) -> DataFrame:
    """Forward-fill each series to one row per `day`, setting the `zeroed` columns to 0 in the added rows."""
    day_before_next = F.date_sub(
        F.lead("day").over(Window.partitionBy(*series_cols).orderBy("day")), 1
    )
    with_gaps = df.withColumn(
        "_gap", F.datediff(F.coalesce(day_before_next, last_day), "day")
    )
    exploded = with_gaps.withColumn("_later", F.explode(F.sequence(F.lit(0), "_gap")))
    zero_filled = {
        name: F.when(F.col("_later") == 0, F.col(name)).otherwise(0) for name in zeroed
    }
    return exploded.withColumns(
        {"day": F.date_add("day", "_later"), **zero_filled}
    ).select(*df.columns)

"""Exact, skew-resistant distinct counts for any grouping.

Most functions take an activity DataFrame: lead rows with a `lead_id`, invoice lines with a `sale_key`, or a union of
both, plus an `amount`. They count whichever of the two ID columns are present.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.bits import WORD_SIZE, bit_mask, word_index
from leadloom.functions.measures import zero_within_tolerance
from leadloom.operators.skew import hot_key_predicate, salt

# Maps each ID column to the name of its distinct count metric.
ID_METRICS = {"lead_id": "lead", "sale_key": "sale"}

# An aggregate function that can be reapplied to its partial results (sum, min, max), and its input column.
Rollup = tuple[Callable[[Column | str], Column], Column | str]


def _available_id_metrics(activity: DataFrame) -> dict[str, str]:
    return {
        name: metric for name, metric in ID_METRICS.items() if name in activity.columns
    }


def _lacks_id(activity: DataFrame) -> Column:
    return reduce(and_, map(F.isnull, _available_id_metrics(activity)))


def aggregate_activity(
    activity: DataFrame,
    keys: Sequence[str],
    leads_where: Mapping[str, Column] | None = None,
    also: Mapping[str, Rollup] | None = None,
) -> DataFrame:
    """Return one row per group with `lead`, `sale` and `revenue` (null if no row has an amount).

    `leads_where` adds a count of the leads with a row matching each condition. `also` adds extra aggregates.

    Aggregates in two phases: first by group and ID, which distributes a large group across all tasks, then by
    group. Using several `count_distinct` calls in one aggregation would instead replicate every row once per count.
    """
    id_metrics = _available_id_metrics(activity)
    lead_filters = dict(leads_where or {})
    rollups = {
        "revenue": (F.sum, "amount"),
        "_turnover": (F.sum, F.abs("amount")),
        **(also or {}),
    }
    per_id = activity.groupBy(*keys, *id_metrics).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in rollups.items()),
        *(F.max(condition).alias(name) for name, condition in lead_filters.items()),
    )
    totals = per_id.groupBy(*keys).agg(
        *(F.count(name).alias(metric) for name, metric in id_metrics.items()),
        *(agg_func(name).alias(name) for name, (agg_func, _) in rollups.items()),
        *(
            F.count(F.when(F.col(name), F.col("lead_id"))).alias(name)
            for name in lead_filters
        ),
    )
    return totals.withColumn(
        "revenue", zero_within_tolerance(F.col("revenue"), F.col("_turnover"))
    ).drop("_turnover")


def pre_aggregate_activity(
    activity: DataFrame, grain: Sequence[str], keys_like: DataFrame | None = None
) -> DataFrame:
    """Pre-aggregate activity to `grain` before it fans out into many groups, keeping distinct counts exact.

    A cell is one combination of `grain` values. Nearly all IDs occur in a single cell, so a group that includes each
    cell once cannot double-count them. They are reduced to the additive counts `pooled_lead` and `pooled_sale`, on
    one row per cell. IDs that span cells, or are hot keys in `keys_like`, keep their own rows. A group's total is
    its distinct ID count plus its pre-aggregated counts.
    """
    id_metrics = _available_id_metrics(activity)
    df = activity.select(*grain, *id_metrics, "amount")
    needs_salt = _lacks_id(df)
    if (
        is_hot := hot_key_predicate(
            df if keys_like is None else keys_like, list(id_metrics), skip_nulls=True
        )
    ) is not None:
        needs_salt |= is_hot
    salted_keys = [*id_metrics, "_salt"]
    per_id_and_cell = (
        df.withColumn("_salt", salt(df, needs_salt))
        .repartition(*salted_keys)
        .groupBy(*salted_keys, *grain)
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "_spans_cells",
            needs_salt | (F.count("*").over(Window.partitionBy(*salted_keys)) > 1),
        )
    )
    spans_cells = F.col("_spans_cells")
    return per_id_and_cell.groupBy(
        *grain, *(F.when(spans_cells, F.col(name)).alias(name) for name in id_metrics)
    ).agg(
        *(
            F.count(F.when(~spans_cells, F.col(name))).alias(f"pooled_{metric}")
            for name, metric in id_metrics.items()
        ),
        F.sum("amount").alias("amount"),
    )


def aggregate_per_bit(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `lead` and `sale` per group and bit `position`. A row counts at every position set in its `bits`.

    Bitmaps are merged per ID, and IDs with identical bitmaps are counted together before the bits are exploded.
    The input may come from `pre_aggregate_activity`, provided that no group contains the same cell twice.
    """
    id_metrics = _available_id_metrics(activity)
    partial_counts = {
        name: f"pooled_{metric}"
        for name, metric in id_metrics.items()
        if f"pooled_{metric}" in activity.columns
    }
    counts = (
        (F.count(name) + (F.sum(partial_counts[name]) if partial_counts else 0)).alias(
            metric
        )
        for name, metric in id_metrics.items()
    )
    return (
        activity.groupBy(*keys, *id_metrics, F.when(_lacks_id(activity), F.col("bits")))
        .agg(
            F.bit_or("bits").alias("bits"),
            *(F.sum(name).alias(name) for name in partial_counts.values()),
        )
        .groupBy(*keys, "bits")
        .agg(*counts)
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(WORD_SIZE - 1))))
        .filter(F.getbit("bits", "position") == 1)
        .groupBy(*keys, "position")
        .agg(*(F.sum(metric).alias(metric) for metric in id_metrics.values()))
    )


def count_distinct_ids(
    df: DataFrame, keys: Sequence[Column | str], id_column: str, **conditions: Column
) -> DataFrame:
    """Count distinct integer IDs per group among the rows matching each named condition.

    IDs are packed into 64-bit bitmap words before the shuffle. This never shuffles more rows than `distinct`, and
    shuffles far fewer when the IDs are sequential.
    """
    mask = bit_mask(F.col(id_column))
    bitmaps = df.groupBy(*keys, word_index(F.col(id_column))).agg(
        *(
            F.bit_or(F.when(condition, mask).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )
    counts = (F.sum(F.bit_count(name)).alias(name) for name in conditions)
    return bitmaps.groupBy(*bitmaps.columns[: len(keys)]).agg(*counts)

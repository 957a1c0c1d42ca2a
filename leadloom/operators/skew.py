"""Hot key detection and skew-tolerant joins.

An always-on campaign, a front-desk phone or a walk-in customer can account for a third of a table. Adaptive query
execution splits a skewed key only when both join sides come directly from a shuffle. An aggregated lookup table
does not, so these joins salt hot keys explicitly.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.sizing import estimated_bytes, is_broadcastable
from leadloom.session import shuffle_partitions

_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 0.001
_SALT = "_salt"
# Cached hot key predicates for each live DataFrame, with a lock for reports that run concurrently.
_hot_key_cache: WeakKeyDictionary[DataFrame, tuple[dict, Lock]] = WeakKeyDictionary()


def hot_key_predicate(
    df: DataFrame, key: Sequence[str], skip_nulls: bool = False
) -> Column | None:
    """Return a predicate matching keys with over half an average partition's rows, or None if there are none.

    Key frequencies are estimated from a sample and affect only partitioning, never results. By definition there are
    fewer hot keys than twice the number of shuffle partitions, and only their hashes are collected. Small tables are
    skipped, as are streams, whose micro-batches are bounded in size.

    Pass an unfiltered DataFrame: Spark evaluates a simple projection only on sampled rows, but a filter on all rows.
    Results are cached per DataFrame and key, so all reports in a refresh reuse them for the cleaned tables.
    """
    predicates, lock = _hot_key_cache.setdefault(df, ({}, Lock()))
    with lock:
        if (cache_key := (*key, skip_nulls)) not in predicates:
            predicates[cache_key] = _sample_hot_key_predicate(
                df.select(*key), skip_nulls
            )
        return predicates[cache_key]


def _sample_hot_key_predicate(df: DataFrame, skip_nulls: bool) -> Column | None:
    if df.isStreaming or is_broadcastable(df, share=0.1):
        return None
    threshold_divisor = 2 * shuffle_partitions(df.sparkSession)
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(1, estimated_bytes(df)))
    )
    key_hash = F.xxhash64(*df.columns)
    sample = df.sample(fraction, seed=1)
    counts = (
        (sample.dropna("all") if skip_nulls else sample)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    sample_size = counts.agg(F.sum("count")).scalar()
    hot_hashes = [
        row.hash
        for row in counts.filter(
            F.col("count") * threshold_divisor > sample_size
        ).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salt(df: DataFrame, condition: Column) -> Column:
    """Return a salt that distributes rows matching `condition` across shuffle partitions, and is 0 for other rows.

    The salt is derived from the input partition id. Unlike a hash, it can separate identical rows, and unlike a
    random number, it is stable across task retries.
    """
    return F.when(
        condition, F.spark_partition_id() % shuffle_partitions(df.sparkSession)
    ).otherwise(0)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Join a large, skewed table to a lookup table with few rows per key. Equivalent to `facts.join`.

    The lookup is broadcast if it is small enough. Otherwise, facts with hot keys are salted and only those keys'
    lookup rows are replicated. If `facts` is a stream or expensive to compute, pass `keys_like` to sample instead:
    one or more tables with a similar distribution over all or some of the join key columns.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), list(key), how)
    sample_sources = (
        [keys_like] if isinstance(keys_like, DataFrame) else keys_like or [facts]
    )
    predicates = (
        hot_key_predicate(df, [name for name in key if name in df.columns])
        for df in sample_sources
    )
    hot_predicates = [predicate for predicate in predicates if predicate is not None]
    return (
        _salted_join(facts, lookup, key, how, reduce(or_, hot_predicates))
        if hot_predicates
        else facts.join(lookup, list(key), how)
    )


def skewed_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join two tables that may both be skewed, salting each hot key on the side where it is hot."""
    hot_on_right = (
        None
        if is_broadcastable(right)
        else hot_key_predicate(right, [key], skip_nulls=True)
    )
    if hot_on_right is None:
        return lookup_join(left, right, [key], "left")
    non_hot_joined = lookup_join(
        left.filter(~hot_on_right),
        right.filter(~hot_on_right),
        [key],
        "left",
        keys_like=left,
    )
    return non_hot_joined.unionByName(
        lookup_join(
            right.filter(hot_on_right),
            left.filter(hot_on_right),
            [key],
            keys_like=right,
        )
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    max_salt = F.when(is_hot, shuffle_partitions(facts.sparkSession) - 1).otherwise(0)
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return (
        facts.withColumn(_SALT, salt(facts, is_hot))
        .join(replicated_lookup, [*key, _SALT], how)
        .drop(_SALT)
    )

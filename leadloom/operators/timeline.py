"""Skew-resistant window functions over time-ordered events, where a hot key may be too large for one task."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.measures import zero_if_null
from leadloom.operators.reshape import top_n_per_group
from leadloom.operators.skew import hot_key_predicate
from leadloom.session import shuffle_partitions

_SLICE, _CARRY = "_slice", "_carry"
_BOUNDARIES_PER_TASK = 4
_INT64_MIN = np.iinfo(np.int64).min


class Timeline:
    """Window functions partitioned by `key` and ordered by the timestamp `time`, then the integer `tiebreak`.

    All three columns must be non-null. A regular key uses one window partition. A hot key, detected on `keys_like`,
    is range-partitioned at sampled boundaries into slices that are processed in parallel. Each slice is aggregated
    to one row, and a window over those rows computes its carry: the state it needs from neighbouring slices. The
    results match those of a single window over the key.
    """

    def __init__(self, keys_like: DataFrame, key: str, time: str, tiebreak: str):
        self._key, self._time = key, time
        self._order = (time, tiebreak)
        self._hot = hot_key_predicate(keys_like, [key], skip_nulls=True)
        self._slice = (
            None
            if self._hot is None
            else _range_bucket_index(keys_like, self._hot, time, tiebreak)
        )
        self._partition = [key] if self._hot is None else [key, _SLICE]
        self._within_slice = Window.partitionBy(*self._partition).orderBy(*self._order)
        self._across_slices = Window.partitionBy(key).orderBy(_SLICE)

    def with_previous(self, events: DataFrame, name: str, value: Column) -> DataFrame:
        """Add `value` from the key's previous event (lag), or null for its first event."""
        is_slice_start = F.lag(self._time).over(self._within_slice).isNull()
        lag_value = F.when(is_slice_start, F.col(_CARRY)).otherwise(
            F.lag(value).over(self._within_slice)
        )
        carry = F.lag(F.max_by(value, F.struct(*self._order))).over(self._across_slices)
        return self._scan(
            events,
            name,
            lag_value,
            lambda hot_events: self._per_slice(hot_events, carry),
        )

    def with_next(self, events: DataFrame, name: str, value: Column) -> DataFrame:
        """Add `value` from the key's next event (lead), or null for its last event."""
        is_slice_end = F.lead(self._time).over(self._within_slice).isNull()
        lead_value = F.when(is_slice_end, F.col(_CARRY)).otherwise(
            F.lead(value).over(self._within_slice)
        )
        carry = F.lead(F.min_by(value, F.struct(*self._order))).over(
            self._across_slices
        )
        return self._scan(
            events,
            name,
            lead_value,
            lambda hot_events: self._per_slice(hot_events, carry),
        )

    def with_position(self, events: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        row_number = F.row_number().over(self._within_slice).cast(
            "bigint"
        ) + zero_if_null(_CARRY)
        carry = F.sum(F.count("*")).over(self._across_slices) - F.count("*")
        return self._scan(
            events,
            name,
            row_number,
            lambda hot_events: self._per_slice(hot_events, carry),
        )

    def with_recent_count(
        self, events: DataFrame, name: str, lookback_micros: int, up_to: int
    ) -> DataFrame:
        """Add a count of the key's strictly earlier events within `lookback_micros` (inclusive), capped at `up_to`."""
        time_window = Window.partitionBy(*self._partition).orderBy("_now")
        # Two running counts take linear time, whereas a sliding frame would be recomputed for every row.
        prior_count = F.count("*").over(
            time_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        expired_count = F.count("*").over(
            time_window.rangeBetween(Window.unboundedPreceding, -lookback_micros - 1)
        )
        count = prior_count - expired_count
        if self._hot is not None:
            count += zero_if_null(
                F.array_size(
                    F.filter(_CARRY, lambda ts: ts >= F.col("_now") - lookback_micros)
                )
            )

        def get_prior_timestamps(hot_events: DataFrame) -> DataFrame:
            latest_events = top_n_per_group(
                hot_events, self._partition, [F.desc("_now")], up_to, "_recency"
            )
            prior_times = F.collect_list(F.collect_list("_now")).over(
                self._across_slices.rowsBetween(-up_to, -1)
            )
            latest_times = F.slice(
                F.sort_array(F.flatten(prior_times), asc=False), 1, up_to
            )
            # Events with equal timestamps don't count each other, so slices sharing one use the first slice's carry.
            same_start_window = Window.partitionBy(self._key, "_start").orderBy(_SLICE)
            slices = self._per_slice(
                latest_events, latest_times, F.min("_now").alias("_start")
            )
            return slices.withColumn(_CARRY, F.first(_CARRY).over(same_start_window))

        with_micros = events.withColumn("_now", F.unix_micros(self._time))
        return self._scan(
            with_micros,
            name,
            F.least(count, F.lit(up_to)).cast("int"),
            get_prior_timestamps,
        ).drop("_now")

    def _per_slice(
        self, events: DataFrame, carry: Column, *extra_aggs: Column
    ) -> DataFrame:
        return events.groupBy(*self._partition).agg(carry.alias(_CARRY), *extra_aggs)

    def _scan(
        self,
        events: DataFrame,
        name: str,
        expr: Column,
        compute_carries: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Evaluate `expr` with each slice's carry, which `compute_carries` derives from the events of hot keys."""
        if self._hot is None:
            return (
                events.withColumn(_CARRY, F.lit(None))
                .withColumn(name, expr)
                .drop(_CARRY)
            )
        sliced = events.withColumn(_SLICE, self._slice)
        with_carry = sliced.join(
            compute_carries(sliced.filter(self._hot)), self._partition, "left"
        )
        return with_carry.withColumn(name, expr).select(*events.columns, name)


def _range_bucket_index(
    events: DataFrame, is_hot: Column, time: str, tiebreak: str
) -> Column:
    """Return each hot-key event's slice index by binary search over the boundaries, or 0 for other events.

    Boundaries come from a sample of a few events per task. Extra boundaries surround each sampled timestamp, so a
    slice containing only some of a timestamp's events contains no other timestamps.
    """
    event_time = F.unix_micros(time)
    fraction = min(
        1.0,
        _BOUNDARIES_PER_TASK * shuffle_partitions(events.sparkSession) / events.count(),
    )
    sampled = (
        events.sample(fraction, seed=1)
        .filter(is_hot)
        .select(event_time, tiebreak)
        .dropna()
        .collect()
    )
    bounds = {
        bound
        for micros, tie in sampled
        for bound in ((micros, _INT64_MIN), (micros, tie), (micros + 1, _INT64_MIN))
    }
    times, ties = map(F.lit, np.array(sorted(bounds), np.int64).reshape(-1, 2).T)

    def advance_index(index: Column, step: Column) -> Column:
        bound_time = F.try_element_at(times, index + step)
        bound_tie = F.try_element_at(ties, index + step)
        is_at_or_after = (event_time > bound_time) | (
            (event_time == bound_time) & (F.col(tiebreak) >= bound_tie)
        )
        return F.when(is_at_or_after, index + step).otherwise(index)

    steps = F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])
    return F.when(is_hot, F.aggregate(steps, F.lit(0), advance_index)).otherwise(0)

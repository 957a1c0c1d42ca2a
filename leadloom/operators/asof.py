"""An as-of join on dates."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import with_columns_no_pushdown


def as_of_join(
    facts: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    fact_date_col: str,
    event_date_col: str,
    how: Literal["inner", "left"] = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the latest `event_date_col` for its key that is on or before its `fact_date_col`.

    Each key's distinct dates are collected into one array, whose size is bounded by the date range. This avoids
    both join fan-out and the per-key sort that a window function would require.
    """
    dates_by_key = events.groupBy(*key).agg(
        F.collect_set(event_date_col).alias("_marks")
    )
    latest_date = F.array_max(
        F.filter("_marks", lambda candidate: candidate <= F.col(fact_date_col))
    )
    joined = with_columns_no_pushdown(
        lookup_join(facts, dates_by_key, key, how, keys_like),
        **{event_date_col: latest_date}
    ).drop("_marks")
    return joined if how == "left" else joined.filter(F.col(event_date_col).isNotNull())

"""Splitting a backlog into batches by arrival time."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.storage.warehouse import Batch


def split_into_batches(
    df: DataFrame, timestamp_col: str, source_id: str, num_batches: int = 2
) -> Iterator[tuple[Batch, DataFrame]]:
    """Split rows into `num_batches` equal intervals of a non-null timestamp column, oldest first.

    `source_id` identifies this exact set of rows, such as one export: a table applies each of its batches only once.
    The intervals are pushed down as scan filters, so files sorted by arrival time are read roughly once in total.
    """
    micros = F.unix_micros(timestamp_col)
    min_micros, max_micros = df.agg(
        F.coalesce(F.min(micros), F.lit(0)), F.coalesce(F.max(micros), F.lit(0))
    ).first()
    bounds = [
        min_micros + (max_micros + 1 - min_micros) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for batch_number, (start, end) in enumerate(pairwise(bounds)):
        start_ts, end_ts = (F.timestamp_micros(F.lit(bound)) for bound in (start, end))
        in_interval = (F.col(timestamp_col) >= start_ts) & (
            F.col(timestamp_col) < end_ts
        )
        yield Batch(f"{source_id} in {num_batches}", batch_number), df.filter(
            in_interval
        )

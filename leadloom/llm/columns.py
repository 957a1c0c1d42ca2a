"""Column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pack_row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns. Unpack with `row.*`."""
    return F.struct("*").alias("row")


def group_key(*columns: Column | str) -> Column:
    """Build a composite string key from `columns`. It is never null, so joins keep groups with null values."""
    return F.to_json(F.array(*columns).cast("array<string>"))

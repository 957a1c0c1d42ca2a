"""Tables that support merges and upserts by key. A batch reads and rewrites only the partitions its keys map to.

A merge is visible to all readers once it returns. Changes are evaluated twice, so stage expensive ones first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.measures import zero_if_null
from leadloom.operators.skew import lookup_join
from leadloom.storage.warehouse import Batch, Table, list_partitions

# Minimum rows per range and maximum number of ranges for a new table.
_LEAST_ROWS, _FIRST_RANGES = 1 << 14, 1024
# Beyond this limit, new ranges wrap around to existing partitions, so sparse ids can't create one folder each.
_MAX_PARTITIONS = 4096


@dataclass(frozen=True)
class PartitionLayout:
    """Maps keys to partitions given a size (range width or bucket count), which is fixed at the initial load."""

    partition_number: Callable[[int], Column]
    size_for: Callable[[DataFrame], int]


def range_layout(key: Column | str, width: int | None = None) -> PartitionLayout:
    """Range-partition sequential ids or timestamps, so recent keys, which change most, share a few partitions.

    Pass a `width` if the table will grow far beyond its initial load.
    """

    def estimate_width(df: DataFrame) -> int:
        min_key, max_key, count = df.agg(
            zero_if_null(F.min(key)), zero_if_null(F.max(key)), F.count(key)
        ).first()
        num_ranges = max(1, min(_FIRST_RANGES, count // _LEAST_ROWS))
        return max(_LEAST_ROWS, min((max_key - min_key) // num_ranges + 1, 2**62))

    def partition_number(size: int) -> Column:
        return F.pmod(F.call_function("div", key, F.lit(size)), _MAX_PARTITIONS)

    return PartitionLayout(partition_number, lambda df: width or estimate_width(df))


def hash_layout(key: Column | str, num_buckets: int) -> PartitionLayout:
    """Hash-partition keys that have no useful ordering."""
    return PartitionLayout(
        lambda size: F.pmod(F.xxhash64(key), size), lambda _: num_buckets
    )


class KeyedTable:
    def __init__(self, table: Table, layout: PartitionLayout):
        self.table = table
        self._layout = layout

    def create(self, df: DataFrame, keys_like: DataFrame | None = None) -> None:
        """Create or reset the table from `df`. A cheaper `keys_like` with the same keys can size the partitions."""
        self.table.create(
            df, self._partition(df if keys_like is None else keys_like, afresh=True)
        )

    def near(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the partitions that `keys` map to."""
        return self.table.read(list_partitions(keys, self._partition(keys)))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows whose key is in the single-column `keys`. The key range is pushed down to the scan."""
        (key,) = keys.columns
        min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
        candidates = self.near(keys).filter(F.col(key).between(min_key, max_key))
        return lookup_join(candidates, keys.distinct(), [key], "left_semi")

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows without rewriting existing data."""
        self.table.append(df, self._partition(df), batch)

    def rewrite(
        self,
        changes: DataFrame,
        update: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions affected by `changes` with the result of applying `update` to their rows."""
        if not self.table.has_applied(batch):
            partition_by = self._partition(changes)
            affected_partitions = list_partitions(changes, partition_by)
            existing = (
                self.table.read(affected_partitions)
                if self.table.exists()
                else changes.limit(0)
            )
            self.table.replace_partitions(
                update(existing), partition_by, affected_partitions, batch
            )

    def merge(
        self,
        changes: DataFrame,
        reducer: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Merge changes that have the table's schema by applying `reducer` to their union with the existing rows."""
        self.rewrite(
            changes, lambda existing: reducer(existing.unionByName(changes)), batch
        )

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        batch: Batch | None = None,
        keep: str = "true",
    ) -> None:
        """Upsert rows using null-safe key matching. A row that fails the `keep` predicate acts as a delete."""

        def apply_upsert(existing: DataFrame) -> DataFrame:
            incoming_keys = df.select(F.struct(*key_cols).alias("_replaced"))
            unchanged = existing.join(
                incoming_keys, F.struct(*key_cols) == F.col("_replaced"), "left_anti"
            )
            return unchanged.unionByName(df.filter(keep))

        self.rewrite(df, apply_upsert, batch)

    def _partition(self, df: DataFrame, afresh: bool = False) -> Column:
        """Build the partition name as `<number>_<size>`, so later jobs can recover the size."""
        existing_partition = (
            None if afresh else next(iter(self.table.version().folders), None)
        )
        size = (
            int(existing_partition.rpartition("_")[2])
            if existing_partition
            else self._layout.size_for(df)
        )
        number = F.coalesce(
            self._layout.partition_number(size).cast("string"), F.lit("null")
        )
        return F.concat(number, F.lit(f"_{size}"))

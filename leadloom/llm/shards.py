"""Write a sorted table as custom-format shards, with output that is idempotent across reruns and executor failures.

Rows are range-partitioned using boundaries that depend only on the data. Each task writes to a unique temporary
file and renames it to a content-addressed name, so multiple attempts of the same task cannot conflict.
Files are visible to readers only once the manifest lists them and `COMMIT_FILE` points to that manifest.
"""

import hashlib
import io
import json
import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadloom.storage.folders import Folder

COMMIT_FILE = "commit.json"
FILE_COLUMNS = "file string, range int, part int, file_bytes bigint, sha256 string"
_RANGE_MEBIBYTES, _MOST_RANGES = 256, 1 << 16
# Only sampled keys are collected to the driver. These set the approximate sample size per range and the overall cap.
_KEYS_PER_RANGE, _MOST_KEYS = 64, 1 << 20


def compute_range_boundaries(sizes_df: DataFrame, ranges: int | None = None) -> list:
    """Return the boundary keys that split (`key`, `bytes`) rows into ranges of roughly equal size.

    Keys are sampled by hash, weighted by byte size. Unlike `repartitionByRange`, this gives the same boundaries
    regardless of input partitioning. Ranges default to 256 MiB, but N MiB of input gets at least sqrt(N) ranges so that
    small inputs are also written in parallel. Above 16 TiB, the range count is capped and the ranges grow instead.
    """
    weight = F.coalesce("bytes", F.lit(0)).cast("bigint") + 1
    total_weight = sizes_df.agg(F.sum(weight)).first()[0] or 1
    total_mib = total_weight / (1 << 20)
    ranges = ranges or min(
        _MOST_RANGES, math.ceil(max(math.sqrt(total_mib), total_mib / _RANGE_MEBIBYTES))
    )
    sample_interval = math.ceil(
        total_weight / min(_MOST_KEYS, ranges * _KEYS_PER_RANGE)
    )
    sampled_df = sizes_df.filter(
        F.col("key").isNotNull()
        & (F.pmod(F.xxhash64("key"), F.lit(sample_interval)) < weight)
    )
    samples = sorted(
        sampled_df.groupBy("key")
        .agg(F.sum(F.greatest(weight, F.lit(sample_interval))))
        .collect()
    )
    if not samples:
        return []
    cum_weights = list(accumulate(size for _, size in samples))
    return sorted(
        {
            samples[bisect_right(cum_weights, cum_weights[-1] * i // ranges)].key
            for i in range(1, ranges)
        }
    )


def range_partition_and_sort(
    df: DataFrame, boundaries: list, *secondary_sort_cols: str
) -> DataFrame:
    """Range-partition by `key` and sort within partitions, nulls first. Adds the partition id as the `range` column."""
    boundary_keys = F.from_json(
        F.lit(json.dumps(boundaries)), ArrayType(df.schema["key"].dataType)
    )
    binary_search_steps = F.array(
        *(F.lit(1 << power) for power in range(len(boundaries).bit_length(), -1, -1))
    )
    range_id = F.aggregate(
        binary_search_steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.try_element_at(boundary_keys, acc + step) <= F.col("key"), step
        ).otherwise(0)
        + acc,
    )
    partitioned_df = df.withColumn("range", range_id).repartitionById(
        len(boundaries) + 1, "range"
    )
    return partitioned_df.sortWithinPartitions("key", *secondary_sort_cols)


class StagedFile(io.RawIOBase):
    """A task output file that is written to a temporary path until `publish` is called."""

    def __init__(self, folder_uri: str):
        self._store, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._store.create_dir(f"{self._folder}/_drafts")
        self._draft = f"{self._folder}/_drafts/{uuid4().hex}"
        self._stream = self._store.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self._digest.update(data)
        bytes_written = self._stream.write(data)
        self.size += bytes_written
        return bytes_written

    def publish(self, range_id: int, part: int, extension: str) -> dict:
        """Move the file to its final path and return its `FILE_COLUMNS` values."""
        self._stream.close()
        digest = self._digest.hexdigest()
        file_name = f"{range_id:06d}-{part:05d}-{digest[:16]}.{extension}"
        if self._store.get_file_info(f"{self._folder}/{file_name}").is_file:
            self._store.delete_file(self._draft)
        else:
            self._store.move(self._draft, f"{self._folder}/{file_name}")
        return {
            "file": file_name,
            "range": range_id,
            "part": part,
            "file_bytes": self.size,
            "sha256": digest,
        }


def open_file(folder_uri: str, file_name: str) -> pa.NativeFile:
    """Open a published file for reading. Files on a local filesystem are memory-mapped for zero-copy reads."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    path = f"{folder}/{file_name}"
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


@dataclass(frozen=True)
class FileSet:
    """A folder of data files and their manifest, immutable once committed."""

    spark: SparkSession
    path: str

    @property
    def uri(self) -> str:
        return self._folder.uri

    def require_uncommitted(self) -> None:
        if self._folder.holds(COMMIT_FILE):
            raise FileExistsError(f"{self.path} already holds committed files")

    def commit(
        self, files_df: DataFrame, totals: dict[str, str] | None = None, **metadata
    ) -> None:
        """Run the write job behind `files_df`, which has one row per output file, and commit the manifest.

        `totals` maps each extra manifest column to a column of `files_df` to sum over all preceding files.
        """
        file_window = Window.orderBy("range", "part")
        running_window = file_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offset_cols = {
            name: F.sum(col).over(running_window) - F.col(col)
            for name, col in (totals or {}).items()
        }
        name = f"manifest-{uuid4().hex}"
        path = (self._folder / name).path
        files_df.withColumns(
            {"number": F.row_number().over(file_window) - 1, **offset_cols}
        ).write.parquet(path)
        self._folder.write_json(
            COMMIT_FILE,
            {
                "manifest": name,
                "files": self.spark.read.parquet(path).count(),
                **metadata,
            },
        )

    def manifest(self) -> DataFrame:
        """Return one row per committed file, each in its own partition."""
        if not self._folder.holds(COMMIT_FILE):
            raise FileNotFoundError(f"{self.path} holds no committed files")
        commit = self._folder.read_json(COMMIT_FILE)
        files_df = self.spark.read.parquet((self._folder / commit["manifest"]).path)
        return files_df.repartitionById(max(1, commit["files"]), "number")

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files first, so a dashboard may read an empty table and a job can't overwrite
a table that it reads. Here every write goes to a new folder, and a small version manifest, written last, lists the
folders that now make up the table:

    <root>/<table>/data/<write_id>/...parquet
    <root>/<table>/versions/0000000007.json

Nothing is ever deleted; `Table.superseded_folders` lists the folders that a retention policy may remove. A table
supports one writer at a time.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.storage.folders import Folder, scratch_folder

_log = logging.getLogger(__name__)

_PARTITION = "part"
_UNPARTITIONED = "all"


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write. A source that numbers its batches also passes `sequence`."""

    name: str
    sequence: int = 0


@dataclass(frozen=True)
class Version:
    """A table manifest: data folders by partition, and the highest sequence applied for each batch name."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


def list_partitions(df: DataFrame, partition_by: Column) -> list[str]:
    """List the partitions that `df` maps to. A table has a few thousand at most, so collecting them is safe."""
    return [
        row[0] for row in df.select(_partition_name(partition_by)).distinct().collect()
    ]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


def _partition_name(partition_by: Column) -> Column:
    return F.coalesce(partition_by.cast("string"), F.lit("none"))


def _version_file(number: int) -> str:
    return f"{number:010d}.json"


class Table:
    """A versioned table. `partition_by` is an expression such as a month; use the same one for every write.

    Partitioned writes are rebalanced, which gives a small partition one file and splits a large one over many tasks.
    """

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self._data = folder / "data"
        self._versions = folder / "versions"
        self._seen = Version()

    def version(self) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        if not self._seen.number or self._versions.holds(
            _version_file(self._seen.number + 1)
        ):
            for latest_file in self._versions.names()[-1:]:
                self._seen = Version(**self._versions.read_json(latest_file))
        return self._seen

    def exists(self) -> bool:
        return self.version().number > 0

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one with the same name, has already been committed."""
        return (
            batch is not None
            and self.version().applied.get(batch.name, -1) >= batch.sequence
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to `partitions`. Later writes don't affect the result."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(
                f"Nothing has been published in {self._versions.path}"
            )
        selected_partitions = (
            sorted(version.folders) if partitions is None else partitions
        )
        folders = {name: version.folders.get(name, []) for name in selected_partitions}
        return self._scan(StructType.fromJson(version.schema), folders)

    def create(self, df: DataFrame, partition_by: Column | None = None) -> None:
        """Create or reset the table from `df`, clearing its record of applied batches."""
        new_folders = self._write(df, partition_by)
        self._publish(Version(self.version().number), df.schema, new_folders, None)

    def replace(
        self,
        df: DataFrame,
        partition_by: Column | None = None,
        batch: Batch | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the rows read back from storage.

        `audit` runs on the written rows before they are published; if it raises, the table is left unchanged.
        """
        if self.has_applied(batch):
            return self.read()
        new_folders = self._write(df, partition_by)
        written_df = self._scan(df.schema, new_folders)
        if audit:
            audit(written_df)
        self._publish(self.version(), df.schema, new_folders, batch)
        return written_df

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Column,
        partitions: Collection[str],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the given partitions, clearing those with no rows in `df`. Other partitions are untouched."""
        if self.has_applied(batch):
            return
        current = self.version()
        new_folders = self._write(df, partition_by)
        if unexpected_partitions := new_folders.keys() - set(partitions):
            raise ValueError(
                f"Rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        retained_folders = {
            name: current.folders[name]
            for name in current.folders.keys() - set(partitions)
        }
        self._publish(current, df.schema, retained_folders | new_folders, batch)

    def append(
        self,
        df: DataFrame,
        partition_by: Column | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Append rows. Passing a `batch` makes the write idempotent."""
        if self.has_applied(batch):
            return
        current = self.version()
        new_folders = self._write(df, partition_by)
        merged_folders = {
            name: current.folders.get(name, []) + folders
            for name, folders in new_folders.items()
        }
        self._publish(current, df.schema, current.folders | merged_folders, batch)

    def location(self) -> str:
        """Return the Parquet folder path of an unpartitioned table whose last write was a full overwrite."""
        (folder,) = self.version().folders[_UNPARTITIONED]
        return (self._data / folder).qualified_path

    def superseded_folders(self) -> list[str]:
        """List data folders from older versions and uncommitted writes that the current version doesn't reference."""
        referenced = {
            folder.split("/")[0]
            for folders in self.version().folders.values()
            for folder in folders
        }
        return [
            (self._data / name).path
            for name in self._data.names()
            if name not in referenced
        ]

    def _write(
        self, df: DataFrame, partition_by: Column | None
    ) -> dict[str, list[str]]:
        write_id = uuid4().hex
        target = self._data / write_id
        if partition_by is None:
            df.write.parquet(target.path)
            return {_UNPARTITIONED: [write_id]}
        with_partition = df.withColumn(_PARTITION, _partition_name(partition_by))
        with_partition.hint("rebalance", _PARTITION).write.partitionBy(
            _PARTITION
        ).parquet(target.path)
        return {
            name.removeprefix(f"{_PARTITION}="): [f"{write_id}/{name}"]
            for name in target.names()
        }

    def _scan(self, schema: StructType, folders: Mapping[str, list[str]]) -> DataFrame:
        paths = [
            (self._data / folder).path
            for partition in folders.values()
            for folder in partition
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def _publish(
        self,
        previous: Version,
        schema: StructType,
        folders: dict[str, list[str]],
        batch: Batch | None,
    ) -> None:
        version = Version(
            number=previous.number + 1,
            schema=schema.jsonValue(),
            folders=folders,
            applied=previous.applied | ({batch.name: batch.sequence} if batch else {}),
        )
        self._versions.write_json(_version_file(version.number), asdict(version))
        self._seen = version
        _log.info("Published version %d in %s", version.number, self._versions.path)


class Warehouse:
    """A folder of tables. Without a `root`, it uses a shared scratch folder that is deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root) if root else scratch_folder(spark, "warehouse")

    def table(self, name: str) -> Table:
        return Table(self.root / name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the rows read back from storage."""
        return self.table(name).replace(df)

    def store_model(self, name: str, save: Callable[[str], None]) -> None:
        """Call `save(path)` to write a model to a new folder, then publish it as the latest version."""
        folder = uuid4().hex
        versions = self.root / name / "versions"
        save((self.root / name / "data" / folder).path)
        versions.write_json(
            _version_file(len(versions.names()) + 1), {"folder": folder}
        )

    def model_path(self, name: str) -> str:
        """Return the path of a model's latest published version."""
        versions = self.root / name / "versions"
        if not (version_files := versions.names()):
            raise FileNotFoundError(f"Nothing has been published in {versions.path}")
        return (
            self.root / name / "data" / versions.read_json(version_files[-1])["folder"]
        ).path

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a temporary view and return it as a DataFrame."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

"""Helpers that avoid recomputing DataFrames and expensive expressions."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.storage.folders import Folder, scratch_folder, temporary_folder

# Staging folder of the active `workspace`, if any.
_workspace: ContextVar[Folder | None] = ContextVar("workspace", default=None)


def stage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared scratch folder and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins accurate size statistics.
    """
    return _materialise_to_parquet(rows, _new_staging_path(rows.sparkSession))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and delete any intermediate data it staged."""
    path = _new_staging_path(spark)
    with workspace(spark):
        return _materialise_to_parquet(compute(), path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged within the `with` block on exit. Write out any results before the block ends."""
    with temporary_folder(spark, "workspace") as folder:
        token = _workspace.set(folder)
        try:
            yield
        finally:
            _workspace.reset(token)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame for the duration of a `with` block, so that long-running jobs do not accumulate files."""
    with temporary_folder(rows.sparkSession, "stage") as folder:
        yield _materialise_to_parquet(rows, folder.path)


def _new_staging_path(spark: SparkSession) -> str:
    active_workspace = _workspace.get()
    return (
        active_workspace / uuid4().hex
        if active_workspace
        else scratch_folder(spark, "stage")
    ).path


def _materialise_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown. Use for expensive expressions that are filtered on.

    Spark pushes a filter below a projection by inlining the projected expressions once per reference, then evaluates
    them again for the output. It does not inline through a generator, so each expression is evaluated only once.
    """
    generator = F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
    return rows.select(
        *(name for name in rows.columns if name not in columns), generator
    )

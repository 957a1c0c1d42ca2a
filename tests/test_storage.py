"""Tests for table storage: atomic commits, exactly-once writes, and partition-level updates."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from leadloom.operators.staging import stage, stage_result, staged
from leadloom.storage.keyed import KeyedTable, hash_layout, range_layout
from leadloom.storage.warehouse import Batch, Warehouse


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_overwriting_table_from_itself_preserves_existing_snapshot(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    warehouse.store("numbers", spark.range(3))
    snapshot_df = table.read()
    warehouse.store("numbers", snapshot_df.withColumn("id", F.col("id") + 10))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [10, 11, 12])
    assert len(table.superseded_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.store("numbers", spark.range(3))
    with pytest.raises(SparkRuntimeException):
        warehouse.store(
            "numbers", spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        )
    assert ids(warehouse.read("numbers")) == [0, 1, 2]


def test_append_is_idempotent_per_batch(spark, warehouse):
    for batch in (
        Batch("feed", 0),
        Batch("feed", 1),
        Batch("feed", 0),
        Batch("feed", 1),
        Batch("other"),
    ):
        warehouse.table("numbers").append(spark.range(1), batch=batch)
    assert warehouse.read("numbers").count() == 3


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("numbers")
    partition_expr = F.floor(F.col("id") / 10)
    table.create(spark.range(0, 30, 5), partition_expr)
    unaffected_files = table.read(["0"]).inputFiles()
    table.replace_partitions(spark.range(11, 12), partition_expr, ["1", "2"])
    assert ids(table.read()) == [0, 5, 11]
    assert table.read(["0"]).inputFiles() == unaffected_files
    with pytest.raises(ValueError):
        table.replace_partitions(spark.range(20), partition_expr, ["1"])
    assert ids(table.read()) == [0, 5, 11]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_upsert_commits_immediately_and_rewrites_only_affected_partitions(
    request, session
):
    warehouse = Warehouse(request.getfixturevalue(session))
    table = KeyedTable(warehouse.table("latest"), range_layout("id", 10_000))
    table.create(warehouse.spark.range(50_000).withColumn("value", F.lit(0)))
    unaffected_files = {
        file for file in warehouse.read("latest").inputFiles() if "part=0_" not in file
    }
    batches = {
        ((7, 1), (8, 1), (None, 1)): {(7, 1), (8, 1), (None, 1)},
        ((8, -1), (None, 2)): {(7, 1), (None, 2)},
    }
    for batch_id, (changes, expected) in enumerate(batches.items()):
        changes_df = warehouse.spark.createDataFrame(changes, "id bigint, value int")
        table.upsert(changes_df, ["id"], Batch("feed", batch_id), keep="value >= 0")
        assert (
            set(warehouse.read("latest").filter("id in (7, 8) or id is null").collect())
            == expected
        )
        assert len(unaffected_files) == 4 and unaffected_files < set(
            warehouse.read("latest").inputFiles()
        )
    assert warehouse.read("latest").count() == 50_000


def test_merge_is_idempotent_per_batch_and_preserves_original_layout(spark, warehouse):
    def sum_totals_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    original, reopened = (
        KeyedTable(warehouse.table("sums"), hash_layout("id", buckets))
        for buckets in (8, 3)
    )
    original.merge(spark.range(1000).withColumn("total", F.col("id")), sum_totals_by_id)
    for batch_id in (0, 1, 1, 2):
        reopened.merge(
            spark.range(7, 8).withColumn("total", F.lit(100)),
            sum_totals_by_id,
            Batch("feed", batch_id),
        )
    matched_df = reopened.matching(spark.range(7, 8))
    assert matched_df.collect() == [(7, 307)] and len(matched_df.inputFiles()) == 1
    assert len(warehouse.read("sums").inputFiles()) == 8


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    retained_df = stage(spark.range(3))
    with staged(retained_df) as temp_df:
        staged_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert staged_file.exists() and staged_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not staged_file.exists()
    assert ids(retained_df) == [0, 1, 2]


def test_stage_result_keeps_output_and_removes_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(stage_result(spark, lambda: stage(spark.range(3))))
        return intermediate_dfs[0].filter("id > 0")

    assert ids(stage_result(spark, compute)) == [1, 2]
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()

import gzip
import hashlib
import io
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from leadloom.llm.shards import (
    FileSet,
    compute_range_boundaries,
    range_partition_and_sort,
)
from leadloom.llm.warc import read_warc, run_warc_round_trip, write_warc
from leadloom.llm.warc_records import Page, build_page_record, read_records
from leadloom.storage.folders import Folder
from tests.llm.support import (
    query_duckdb,
    make_dataframe,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import SimulatedCrash, assert_same_rows, explain_plan

# Synthetic pages: duplicate payloads on either side of the 1,000-byte threshold, and text that mimics WARC headers.
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "é" * 500),
    (9, "http://a.example/9", "é" * 500),
    (9, "http://a.example/9", "é" * 500),
    (2, None, "é" * 500),
    (2, None, "é" * 500),
    (None, "http://a.example/1", "é" * 500),
    (1, "http://a.example/1", "é" * 501),
    (3, "", "y" * 999),
    (4, "http://b.example/a b\r\nWARC-Type: revisit", "y" * 999),
    (5, "http://b.example/ü", None),
    (6, "http://b.example/ü", ""),
    (-7, "http://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (8, "http://c.example/long", random_text(8, 300_000)),
]
PAGES = [
    (i, f"http://host{i % 7}.example/{i}", random_text(i % 40, 300)) for i in range(120)
]


def read_warc_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


@pytest.mark.parametrize(
    "pages", [None, EDGE_CASE_PAGES, []], ids=["sample", "odd", "empty"]
)
def test_round_trip_matches_reference_sql(large_spark, sample_dir, tmp_path, pages):
    data_dir = sample_dir if pages is None else write_corpus(tmp_path, pages=pages)
    assert_same_rows(
        run_warc_round_trip(large_spark, data_dir),
        query_duckdb(data_dir, "warc_round_trip"),
    )


def test_records_are_well_formed_and_revisits_reference_original_response(
    spark, tmp_path
):
    output_dir = tmp_path / "with space"
    write_warc(
        with_conflicting_columns(
            make_dataframe(spark, "pages", EDGE_CASE_PAGES),
            "key payload content range original",
        ),
        str(output_dir),
    )
    records = [
        record
        for data in read_warc_files(output_dir).values()
        for record in read_records(gzip.open(io.BytesIO(data)))
    ]
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert (
        len(headers_by_id) == len(records) and records[0][0]["WARC-Type"] == "warcinfo"
    )
    revisits = [
        headers
        for headers in headers_by_id.values()
        if headers["WARC-Type"] == "revisit"
    ]
    assert [
        headers_by_id[headers["WARC-Refers-To"]]["Page-ID"] for headers in revisits
    ] == ["9"] * 4
    responses = (
        read_warc(spark, str(output_dir)).filter("record_type = 'response'").collect()
    )
    expected = [
        (page_id, html or "")
        for page_id, _, html in EDGE_CASE_PAGES
        if html != "é" * 500 or page_id == 9
    ]
    assert Counter((row.page_id, row.payload.decode()) for row in responses) == Counter(
        expected
    )
    assert "http://b.example/a%20b%0D%0AWARC-Type:%20revisit" in {
        row.url for row in responses
    }


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, large_spark, tmp_path
):
    write_warc(
        make_dataframe(spark, "pages", PAGES).coalesce(1),
        str(tmp_path / "a"),
        9000,
        ranges=3,
    )
    write_warc(
        make_dataframe(large_spark, "pages", PAGES[::-1]).repartition(5),
        str(tmp_path / "b"),
        9000,
        ranges=3,
    )
    files = read_warc_files(tmp_path / "a")
    assert files == read_warc_files(tmp_path / "b")
    manifest = (
        FileSet(spark, str(tmp_path / "a")).manifest().orderBy("number").collect()
    )
    digests = {name: hashlib.sha256(data).hexdigest() for name, data in files.items()}
    assert {row.file: row.sha256 for row in manifest} == digests
    assert {row.range for row in manifest} == {0, 1, 2} and sum(
        row.records for row in manifest
    ) == len(PAGES)
    assert (
        max(map(len, files.values())) <= 9000
        and sum(len(data) < 7000 for data in files.values()) <= 3
    )
    records = (
        record
        for data in files.values()
        for record in read_records(gzip.open(io.BytesIO(data)))
    )
    assert [
        headers["WARC-Target-URI"] for headers, _ in records if "Page-ID" in headers
    ] == sorted(page[1] for page in PAGES)
    decompressor = zlib.decompressobj(wbits=31)
    assert (
        decompressor.decompress(files[manifest[0].file]).count(b"WARC-Type") == 1
        and decompressor.unused_data
    )


def test_only_committed_files_are_visible(spark, tmp_path):
    with patch.object(Folder, "write_json", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        write_warc(make_dataframe(spark, "pages", PAGES[:30]), str(tmp_path), 9000)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(make_dataframe(spark, "pages", PAGES[:27]), str(tmp_path), 9000)
    assert sorted(
        row.page_id for row in read_warc(spark, str(tmp_path)).collect()
    ) == list(range(27))
    with pytest.raises(FileExistsError):
        write_warc(make_dataframe(spark, "pages", PAGES), str(tmp_path))


def test_rejects_corrupt_records():
    record = gzip.decompress(
        build_page_record(
            Page(1, "http://a.example"), b"hello", "2025-01-01T00:00:00Z", None, 0
        )
    )
    # Corrupt the record by changing one payload byte or truncating it.
    for corrupt_record in (
        record.replace(b"hello", b"jello"),
        record[:-6],
        record[:40],
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupt_record)))


def test_range_partitions_are_balanced_by_bytes_despite_row_size_skew(spark):
    sizes_df = spark.range(20_000).select(
        F.col("id").alias("key"), F.expr("if(id < 1000, 5000, 50)").alias("bytes")
    )
    totals_df = (
        range_partition_and_sort(sizes_df, compute_range_boundaries(sizes_df, 6))
        .groupBy(F.spark_partition_id())
        .agg(F.sum("bytes"))
    )
    partition_bytes = [row[1] for row in totals_df.collect()]
    assert len(partition_bytes) == 6 and max(partition_bytes) < 1.5 * min(
        partition_bytes
    )
    assert "from_json" not in explain_plan(totals_df)

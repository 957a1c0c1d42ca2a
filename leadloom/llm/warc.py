"""Read and write web pages as WARC archives. The same input always produces byte-identical files."""

import io
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.llm.arrays import SLICE_BYTES, split_batch_by_size
from leadloom.llm.shards import (
    FILE_COLUMNS,
    StagedFile,
    FileSet,
    open_file,
    compute_range_boundaries,
    range_partition_and_sort,
)
from leadloom.llm.tables import read_corpus_table
from leadloom.llm.warc_records import (
    Page,
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
    read_records,
)
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import staged
from leadloom.storage.folders import scratch_folder

_MANIFEST_SCHEMA = f"{FILE_COLUMNS}, records bigint, first_url string, last_url string"
_RECORDS_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "url string, payload binary, file string"
)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 1000,
    captured_at: str = "1970-01-01T00:00:00Z",
    ranges: int | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row, sorted by URL.

    Files roll over before their compressed size would exceed `max_file_bytes`, so only a single-record file can be
    larger. Headers, ids and digests are derived from the row. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is stored as a response, and the rest as revisit records pointing to it.

    Null html becomes an empty payload, and a null or empty URL becomes `about:blank`. Spaces and control characters in
    URLs are percent-encoded. Null ids sort lowest. Duplicate rows each produce a record, and all rows tied for the
    largest id are responses. Other columns are ignored. Empty input produces an archive with no data files. Raises
    FileExistsError if the folder already contains a committed archive; a folder left by a failed run can be reused.
    """
    archive = FileSet(pages_df.sparkSession, folder)
    archive.require_uncommitted()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed_df = pages_df.select(
        F.concat_ws(" ", "url", "page_id").alias("key"),
        F.col("page_id").cast("bigint"),
        "url",
        # Deduplicate on SHA-256, because SHA-1, which the format prescribes, has known collisions.
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    uri = archive.uri
    manifest_schema = StructType.fromDDL(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            records = _encode_records(
                _iter_rows(chain([first_batch], batches)), captured_at
            )
            manifest_rows = _write_rolling_files(
                records,
                uri,
                first_batch["range"][0].as_py(),
                max_file_bytes,
                captured_at,
            )
            yield pa.RecordBatch.from_pylist(
                list(manifest_rows), to_arrow_schema(manifest_schema)
            )

    with staged(
        keyed_df.withColumn("bytes", F.length("payload")).drop("payload")
    ) as metadata_df:
        with staged(
            _select_canonical_pages(metadata_df, min_revisit_bytes)
        ) as canonical_df:
            duplicates_df = lookup_join(metadata_df, canonical_df, ["content"]).drop(
                "bytes"
            )
            markers_df = duplicates_df.where(
                ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
            )
            # Each marker row sorts just before the page it flags as a revisit, so payloads are shuffled only once.
            combined_df = keyed_df.unionByName(
                markers_df, allowMissingColumns=True
            ).withColumn("is_page", F.isnull("original"))
            sorted_df = range_partition_and_sort(
                combined_df,
                compute_range_boundaries(metadata_df, ranges),
                "page_id",
                "url",
                "content",
                "is_page",
            )
            archive.commit(
                sorted_df.drop("key").mapInArrow(write_partition, manifest_schema)
            )


def _select_canonical_pages(metadata_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the canonical page for each duplicated payload of at least `min_bytes`."""
    by_content = metadata_df.where(F.col("bytes") >= min_bytes).groupBy("content")
    canonical_df = by_content.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    return canonical_df.where(F.col("pages") > 1).drop("pages")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in split_batch_by_size(
            batch,
            pc.binary_length(batch["payload"]).fill_null(0).to_numpy(),
            SLICE_BYTES,
        ):
            yield from chunk.to_pylist()


def _encode_records(rows: Iterable[dict], date: str) -> Iterator[tuple[Page, bytes]]:
    current_key = None
    canonical_page = None
    occurrence = 0
    for row in rows:
        page = Page(row["page_id"], row["url"])
        if (page, row["content"]) != current_key:
            current_key = (page, row["content"])
            canonical_page = None
            occurrence = 0
        if row["is_page"]:
            yield page, build_page_record(
                page, row["payload"], date, canonical_page, occurrence
            )
            occurrence += 1
        else:
            canonical_page = Page(**row["original"])


def _write_rolling_files(
    records: Iterator[tuple[Page, bytes]],
    uri: str,
    range_id: int,
    max_bytes: int,
    date: str,
) -> Iterator[dict]:
    part, (page, record) = 0, next(records, (None, b""))
    while page:
        file = StagedFile(uri)
        stats = {"records": 0, "first_url": page.target_uri}
        file.write(build_warcinfo_record(record, date))
        while page and (not stats["records"] or file.size + len(record) <= max_bytes):
            file.write(record)
            stats |= {"records": stats["records"] + 1, "last_url": page.target_uri}
            page, record = next(records, (None, b""))
        yield file.publish(range_id, part, "warc.gz") | stats
        part += 1


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's records and verify their digests. Files not listed in the manifest are ignored.

    Revisit records have a null `payload`. They carry the canonical page's payload length and digest, and its id in
    `refers_to`.
    """
    archive = FileSet(spark, folder)
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    uri = archive.uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with io.BufferedReader(
                pa.CompressedInputStream(open_file(uri, file_name), "gzip"), SLICE_BYTES
            ) as stream:
                rows, buffered_bytes = [], 0
                for fields, block in read_records(stream):
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
                        rows, buffered_bytes = [], 0
                    if fields["WARC-Type"] != "warcinfo":
                        rows.append(
                            parse_page_record(fields, block) | {"file": file_name}
                        )
                        buffered_bytes += len(block)
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return archive.manifest().select("file").mapInArrow(read_files, schema)


def run_warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, then read back each page's record metadata."""
    folder = output_dir or scratch_folder(spark, "warc").path
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

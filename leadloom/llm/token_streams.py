"""Store token ids as fixed-length sequences in Arrow stream files, for zero-copy random access during training.

Documents are concatenated in id order and split into sequences. Documents never span files, so only the last
sequence of each file is padded. Record batches have one row per sequence:

    input_ids       fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask  fixed-size list of booleans, false for padding
    doc_ids         ids of the documents that start in this sequence
    doc_starts      start offsets of those documents within the sequence

Stream files have no footer, so the manifest stores the byte offset of every batch.
"""

import json
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.llm.arrays import to_binary_array, to_list_array, iter_text_slices
from leadloom.llm.shards import (
    COMMIT_FILE,
    FILE_COLUMNS,
    StagedFile,
    FileSet,
    open_file,
    compute_range_boundaries,
    range_partition_and_sort,
)
from leadloom.llm.sharing import broadcast_model
from leadloom.llm.tables import read_corpus_table
from leadloom.llm.tokens import (
    ENCODING_SLICE_BYTES,
    END_ID,
    ID_TYPE,
    TextEncoder,
    resolve_tokenizer_path,
)
from leadloom.operators.staging import staged
from leadloom.storage.folders import scratch_folder

_MANIFEST_SCHEMA = (
    f"{FILE_COLUMNS}, tokens bigint, sequences bigint, batch_positions array<bigint>"
)


@dataclass(frozen=True)
class StreamLayout:
    """Layout settings for token streams. A file rolls over after the document that takes it to `tokens_per_file`."""

    sequence_length: int = 2048
    sequences_per_batch: int = 512
    tokens_per_file: int = 1 << 29
    end_id: int = END_ID
    pad_id: int = 0

    def __post_init__(self):
        if (
            min(self.sequence_length, self.sequences_per_batch, self.tokens_per_file)
            < 1
        ):
            raise ValueError("Sequences, batches and files must have room for a token")


class _StreamWriter:
    """Writer for a single stream file. Buffers only the tokens that don't yet fill a batch."""

    def __init__(self, uri: str, layout: StreamLayout, id_type: np.dtype):
        self._layout, self._file = layout, StagedFile(uri)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(id_type), layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(self._file, self._schema)
        self._ids = np.empty(0, id_type)
        self._doc_starts = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._positions = []
        self.tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, doc_starts: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_starts = np.concatenate(
            [self._doc_starts, doc_starts + len(self._ids)]
        )
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self.tokens += len(ids)
        while len(self._ids) >= (
            tokens_per_batch := self._layout.sequence_length
            * self._layout.sequences_per_batch
        ):
            self._write_batch(tokens_per_batch)

    def publish(self, range_id: int, part: int) -> dict:
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._stream.close()
        num_sequences = -(-self.tokens // self._layout.sequence_length)
        stats = {
            "tokens": self.tokens,
            "sequences": num_sequences,
            "batch_positions": self._positions,
        }
        return self._file.publish(range_id, part, "arrows") | stats

    def _write_batch(self, num_tokens: int) -> None:
        seq_len = self._layout.sequence_length
        padding = (0, -num_tokens % seq_len)
        ids = np.pad(
            self._ids[:num_tokens], padding, constant_values=self._layout.pad_id
        )
        list_offsets = np.searchsorted(
            self._doc_starts, np.arange(0, len(ids) + 1, seq_len)
        )
        num_docs = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), seq_len),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(np.ones(num_tokens, bool), padding)), seq_len
            ),
            to_list_array(self._doc_ids[:num_docs], list_offsets),
            to_list_array(
                (self._doc_starts[:num_docs] % seq_len).astype(np.int32), list_offsets
            ),
        ]
        batch = pa.record_batch(columns, schema=self._schema)
        self._stream.write_batch(batch)
        self._positions.append(self._file.size - pa.ipc.get_record_batch_size(batch))
        self._ids, self._doc_ids = self._ids[num_tokens:], self._doc_ids[num_docs:]
        self._doc_starts = self._doc_starts[num_docs:] - num_tokens


def write_token_streams(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    layout: StreamLayout = StreamLayout(),
    ranges: int | None = None,
) -> None:
    """Tokenize each (`doc_id`, `text`) row, append the end token, and write the results in ascending id order.

    Null text is treated as empty and produces only the end token; long text spans multiple sequences. Null ids sort
    first, ties are broken by text, and duplicate rows are kept. Other columns are ignored. Empty input produces no data
    files. Raises FileExistsError if the folder already contains committed files.
    """
    spark = documents_df.sparkSession
    file_set = FileSet(documents_df.sparkSession, folder)
    file_set.require_uncommitted()
    encoder = TextEncoder(tokenizer_path)
    id_type = (
        np.dtype("<u2")
        if max(encoder.largest_id, layout.end_id, layout.pad_id) < 1 << 16
        else ID_TYPE
    )
    encoder_bc = broadcast_model(spark, encoder)
    uri = file_set.uri
    manifest_schema = StructType.fromDDL(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        manifest_rows, writer = [], None
        for batch in iter_text_slices(batches, ENCODING_SLICE_BYTES):
            range_id, start = batch["range"][0].as_py(), 0
            ids, offsets = encoder_bc.value.encode_with_end(
                batch["text"], layout.end_id
            )
            while start < len(batch):
                writer = writer or _StreamWriter(uri, layout, id_type)
                end = min(
                    len(batch),
                    np.searchsorted(
                        offsets, offsets[start] + layout.tokens_per_file - writer.tokens
                    ),
                )
                doc_starts = offsets[start:end] - offsets[start]
                writer.add(
                    batch["key"][start:end],
                    ids[offsets[start] : offsets[end]],
                    doc_starts,
                )
                if writer.tokens >= layout.tokens_per_file:
                    manifest_rows.append(writer.publish(range_id, len(manifest_rows)))
                    writer = None
                start = end
        if writer:
            manifest_rows.append(writer.publish(range_id, len(manifest_rows)))
        yield pa.RecordBatch.from_pylist(
            manifest_rows, to_arrow_schema(manifest_schema)
        )

    keyed_df = documents_df.select(F.col("doc_id").cast("bigint").alias("key"), "text")
    with staged(
        keyed_df.select("key", F.octet_length("text").alias("bytes"))
    ) as sizes_df:
        boundaries = compute_range_boundaries(sizes_df, ranges)
    file_set.commit(
        range_partition_and_sort(keyed_df, boundaries, "text").mapInArrow(
            write_partition, manifest_schema
        ),
        totals={"first_token": "tokens", "first_sequence": "sequences"},
        sequences_per_batch=layout.sequences_per_batch,
    )


def _read_document_batches(
    file: pa.NativeFile, global_offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of documents from one file. `global_offset` is the position of its first token across all files."""

    def build_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "doc_id": doc_ids,
            "start": offsets[:-1] + global_offset,
            "n_tokens": np.diff(offsets),
        }
        return pa.record_batch(columns | {"ids": to_binary_array(ids, offsets)})

    # Buffer the last document of each batch, since it may continue in the next one.
    pending_doc_id = pa.array([], pa.int64())
    pending_tokens = np.empty(0, ID_TYPE)
    for batch in pa.ipc.open_stream(file):
        unpadded = (
            batch["input_ids"]
            .flatten()
            .to_numpy()[: batch["attention_mask"].flatten().true_count]
        )
        starts = batch["doc_starts"]
        starts = (
            starts.value_parent_indices().to_numpy() * batch["input_ids"].type.list_size
            + starts.values.to_numpy()
        )
        offsets = np.concatenate(
            [np.zeros(len(pending_doc_id), np.int64), starts + len(pending_tokens)]
        )
        doc_ids, ids = pa.concat_arrays(
            [pending_doc_id, batch["doc_ids"].flatten()]
        ), np.concatenate([pending_tokens, unpadded])
        yield build_batch(doc_ids[:-1], ids, offsets)
        pending_doc_id, pending_tokens, global_offset = (
            doc_ids[-1:],
            ids[offsets[-1] :],
            global_offset + offsets[-1],
        )
    yield build_batch(
        pending_doc_id, pending_tokens, np.array([0, len(pending_tokens)])
    )


def read_token_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Read token streams as one row per document.

    `ids` holds the token ids as little-endian uint32 values, and `start` is the document's global token offset.
    """
    file_set = FileSet(spark, folder)
    uri = file_set.uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(uri, manifest_row["file"]) as file:
                yield from _read_document_batches(file, manifest_row["first_token"])

    files_df = file_set.manifest().select("file", "first_token")
    return files_df.mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenSequences:
    """A random-access training dataset that needs no Spark: `sequences[i]` returns (`input_ids`, `attention_mask`).

    Only the batch containing the sequence is read. On a local filesystem, both arrays are zero-copy views of the
    memory-mapped file.
    """

    def __init__(self, folder_uri: str):
        with open_file(folder_uri, COMMIT_FILE) as file:
            commit = json.loads(file.read())
        self._uri = folder_uri
        self._per_batch = commit["sequences_per_batch"]
        self._files = pq.read_table(f"{folder_uri}/{commit['manifest']}").sort_by(
            "number"
        )
        self._firsts = self._files["first_sequence"].to_pylist()
        self._length = sum(self._files["sequences"].to_pylist())

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        index = range(self._length)[index]
        file_index = bisect_right(self._firsts, index) - 1
        batch_index, row_index = divmod(
            index - self._firsts[file_index], self._per_batch
        )
        with open_file(self._uri, self._files["file"][file_index].as_py()) as file:
            schema = pa.ipc.read_schema(file)
            file.seek(self._files["batch_positions"][file_index][batch_index].as_py())
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(file), schema)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )


def run_token_stream_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token sequences, then read back each document's offset, length and checksum."""
    folder = output_dir or scratch_folder(spark, "tokens").path
    documents_df = read_corpus_table(spark, data_dir, "documents")
    write_token_streams(
        documents_df, folder, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return read_token_streams(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

"""Pack training examples into sequences using vector bin packing over token, segment and loss token limits.

Uses the dot product heuristic of Panigrahy, Talwar, Uyeda and Wieder (2011): among the pieces that still fit in the
current sequence, pick the one whose demand vector best aligns with the remaining capacity. A sequence with spare loss
token capacity therefore favors a long answer, while one that has used it up favors a long prompt.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.arrays import to_binary_array, lengths_to_offsets, split_batch_by_size
from leadloom.llm.sharing import broadcast_model
from leadloom.llm.tables import read_corpus_table
from leadloom.llm.tokens import (
    ENCODING_SLICE_BYTES,
    END_ID,
    ID_TYPE,
    TextEncoder,
    resolve_tokenizer_path,
)
from leadloom.session import shuffle_partitions

VOCABULARY_FILE = "word_bpe_49k.json"
# Number of pieces packed per batch. This bounds task memory at the cost of one partially filled sequence per batch.
PIECES_AT_ONCE = 4096
# Bytes of text per partition: large enough to pack efficiently, and small enough to sort and to recompute on failure.
LEAST_SHARE_BYTES = 4 << 20
MOST_SHARE_BYTES = 256 << 20
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary, loss_mask binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be 1 or more")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    loss_mask: np.ndarray


def assign_pieces_to_sequences(
    tokens: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> list[list[int]]:
    """Bin-pack pieces and return the piece indices for each sequence. Every piece must fit the limits on its own."""
    order = np.argsort(tokens, kind="stable")
    demands = np.stack([tokens, np.ones_like(tokens), loss_tokens])[:, order]
    capacity = np.array(astuple(limits))
    utilization = demands / capacity[:, None]
    # Weight each dimension by its average utilization so that the tightest limit dominates.
    weighted_demands = np.ascontiguousarray(
        utilization * (utilization.mean(axis=1) / capacity)[:, None]
    )
    lengths = demands[0].copy()
    loss_counts = demands[2].copy()
    unassigned = np.ones(len(order), bool)
    sequences = []
    while unassigned.any():
        remaining, sequence = capacity.copy(), []
        while remaining[1] and (
            num_candidates := lengths.searchsorted(remaining[0], "right")
        ):
            fits = unassigned[:num_candidates] & (
                loss_counts[:num_candidates] <= remaining[2]
            )
            best_index = (
                remaining @ weighted_demands[:, :num_candidates] * fits
            ).argmax()
            if not fits[best_index]:
                break
            unassigned[best_index] = False
            remaining -= demands[:, best_index]
            sequence.append(int(order[best_index]))
        if not sequence:
            raise ValueError("A piece exceeds the limits by itself")
        sequences.append(sequence)
    return sequences


def _split_example(
    doc_id: int | None, ids: np.ndarray, loss_mask: np.ndarray, limits: SequenceLimits
) -> Iterator[_Piece]:
    start = 0
    while start < len(ids):
        end = start + limits.tokens
        if np.count_nonzero(loss_mask[start:end]) > limits.loss_tokens:
            end = start + int(np.flatnonzero(loss_mask[start:end])[limits.loss_tokens])
        yield _Piece(doc_id, start, len(ids), ids[start:end], loss_mask[start:end])
        start = end


def _iter_encoded_pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    limits: SequenceLimits,
    end_id: int,
) -> Iterator[_Piece]:
    def flatten_turns(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array, np.ndarray]:
        return *batch["turns"].flatten().flatten(), lengths_to_offsets(
            batch["turns"].value_lengths().fill_null(0).to_numpy()
        )

    for input_batch in batches:
        texts, _, turn_offsets = flatten_turns(input_batch)
        example_bytes = np.diff(
            lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
                turn_offsets
            ]
        )
        for batch in split_batch_by_size(
            input_batch, example_bytes, ENCODING_SLICE_BYTES
        ):
            texts, learn_flags, turn_offsets = flatten_turns(batch)
            ids, id_offsets = encoder.encode_with_end(texts, end_id)
            loss_mask = np.repeat(
                learn_flags.fill_null(False).to_numpy(zero_copy_only=False),
                np.diff(id_offsets),
            )
            example_offsets = id_offsets[turn_offsets]
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), example_offsets, example_offsets[1:]
            ):
                yield from _split_example(
                    doc_id, ids[start:end], loss_mask[start:end], limits
                )


def _build_packed_batch(
    pieces: tuple[_Piece, ...], limits: SequenceLimits, first_sequence: int
) -> pa.RecordBatch:
    lengths = np.array([len(piece.ids) for piece in pieces])
    loss_counts = np.array([np.count_nonzero(piece.loss_mask) for piece in pieces])
    sequences = assign_pieces_to_sequences(lengths, loss_counts, limits)
    order = np.concatenate(sequences)
    segment_counts = np.array([len(sequence) for sequence in sequences])
    doc_ids, starts, doc_tokens, ids, loss_masks = zip(
        *(pieces[index] for index in order)
    )
    offsets = lengths_to_offsets(lengths[order])
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": np.array(starts),
            "length": lengths[order],
            "loss_tokens": loss_counts[order],
            "doc_tokens": np.array(doc_tokens),
            "sequence_id": np.repeat(
                first_sequence + np.arange(len(sequences)), segment_counts
            ),
            "offset": offsets[:-1]
            - np.repeat(
                offsets[lengths_to_offsets(segment_counts)[:-1]], segment_counts
            ),
            "ids": to_binary_array(np.concatenate(ids), offsets),
            "loss_mask": to_binary_array(np.concatenate(loss_masks), offsets),
        }
    )


def _estimate_num_partitions(examples: DataFrame) -> int:
    """Estimate the partition count from total text bytes, so it scales with both example length and corpus size."""

    def add_turn_bytes(acc: Column, turn: Column) -> Column:
        return acc + F.zeroifnull(F.octet_length(turn["text"])) + 1

    total_bytes = (
        examples.agg(
            F.sum(F.aggregate("turns", F.lit(0).cast("bigint"), add_turn_bytes))
        ).first()[0]
        or 1
    )
    preferred_partitions = min(
        shuffle_partitions(examples.sparkSession),
        math.ceil(total_bytes / LEAST_SHARE_BYTES),
    )
    return max(preferred_partitions, math.ceil(total_bytes / MOST_SHARE_BYTES))


def pack_examples(
    examples: DataFrame,
    tokenizer: str | Path,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one row per piece.

    An example has a `doc_id` and `turns`, an array of (`text`, `learn`). Each turn is followed by `end_id`, and its
    tokens contribute to the loss if `learn` is true. An example is split only if it exceeds a limit on its own, into
    the longest pieces that fit. `start` is a piece's position in its example and `offset` its position in its sequence.
    `ids` are little-endian unsigned 32-bit integers and `loss_mask` has one byte per token. Sequence ids have gaps.

    A null text is treated as empty and a null `learn` as false. An example without turns produces no pieces. Every row
    is a separate example, including duplicate rows and rows with null or duplicate ids. Ties are broken by a hash of
    the id, so the output is deterministic for the same input and settings. Other columns are ignored, and empty input
    gives empty output.
    """
    spark = examples.sparkSession
    encoder = broadcast_model(spark, TextEncoder(tokenizer))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for pieces in batched(
            _iter_encoded_pieces(batches, encoder.value, limits, end_id), PIECES_AT_ONCE
        ):
            packed_batch = _build_packed_batch(pieces, limits, next_sequence_id)
            next_sequence_id = packed_batch["sequence_id"][-1].as_py() + 1
            yield packed_batch

    turns = F.transform(
        "turns",
        lambda turn: F.struct(turn["text"].alias("text"), turn["learn"].alias("learn")),
    )
    num_partitions = _estimate_num_partitions(examples)
    # Round-robin partitioning spreads sources and duplicates evenly; sorting makes task retries deterministic.
    repartitioned = examples.select(
        F.col("doc_id").cast("bigint"), turns.alias("turns")
    ).repartition(num_partitions)
    pieces = repartitioned.sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "turns"
    ).mapInArrow(pack_partition, _PIECES_SCHEMA)
    return pieces.withColumn(
        "sequence_id", F.col("sequence_id") * num_partitions + F.spark_partition_id()
    )


def documents_to_examples(documents: DataFrame) -> DataFrame:
    """Convert plain documents to single-turn examples in which every token contributes to the loss."""
    return documents.select(
        "doc_id", F.array(F.struct("text", F.lit(True).alias("learn"))).alias("turns")
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with padded `ids` and `loss_mask`, plus `segment_lengths` for attention masking."""

    def concat_field(field: str) -> Column:
        return F.aggregate(
            "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece[field])
        )

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                concat_field("ids"),
                length * ID_TYPE.itemsize,
                F.lit(np.array(pad_id, ID_TYPE).tobytes()),
            ).alias("ids"),
            F.rpad(concat_field("loss_mask"), length, F.lit(b"\0")).alias("loss_mask"),
            F.col("pieces.length").alias("segment_lengths"),
        )
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack plain documents using the default limits, and add a checksum of each piece's token ids."""
    pieces = pack_examples(
        documents_to_examples(documents),
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def run_packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and return each piece's sequence and offset."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )

"""Exact top-k search by inner product over a bit-sliced index (after Rinfret, O'Neil and O'Neil, SIGMOD 2001).

A block of rows is stored as bitmaps, one for each bit of each quantised dimension. A query's scores are computed for
64 rows per machine word by adding bitmaps, which yields one bitmap per bit of the score. The top rows are selected by
scanning those bitmaps from the most significant bit down, and only their scores are decoded into integers.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.llm.arrays import split_batch_by_size
from leadloom.llm.tables import read_corpus_table
from leadloom.operators.reshape import union_by_name
from leadloom.operators.staging import stage
from leadloom.session import shuffle_partitions

_VALUES_PER_INDEX_BLOCK = 1 << 19
_VALUES_PER_QUERY_BLOCK = 1 << 15
# A tile pairs this many query blocks with this many index blocks, regardless of the size of either table.
_BLOCKS_PER_TILE = 64
# Queries are batched so that one bitmap per query totals this many words, which keeps the sums in the CPU cache.
_WORDS_PER_CHUNK = 256


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _carry_save_add(terms: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal weight with full adders. Return the sum bit of that weight and the carries."""
    carries = []
    while len(terms) > 2:
        third = len(terms) // 3
        a = terms[:third]
        b = terms[third : 2 * third]
        c = terms[2 * third : 3 * third]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        terms = terms[2 * third :]
    if len(terms) == 2:
        carries.append(terms[:1] & terms[1:])
    return np.bitwise_xor.reduce(terms), carries


@dataclass(frozen=True)
class SlicedBlock:
    """A block of rows sorted by id. `slices[b, j]` is the bitmap of bit b of dimension j, relative to `lows[j]`."""

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "SlicedBlock":
        order = np.argsort(ids, kind="stable")
        lows = values.min(axis=0)
        deltas = np.ascontiguousarray((values[order] - lows).T)
        bit_width = max(1, int(deltas.max()).bit_length())
        return cls(
            ids[order],
            lows,
            np.stack(
                [
                    _pack_bitmaps((deltas >> bit & 1).astype(bool))
                    for bit in range(bit_width)
                ]
            ),
        )

    @classmethod
    def from_row(cls, row: dict) -> "SlicedBlock":
        ids = np.frombuffer(row["ids"], np.int64)
        lows = np.frombuffer(row["lows"], np.int64)
        return cls(
            ids,
            lows,
            np.frombuffer(row["slices"], "<u8").reshape(
                -1, len(lows), math.ceil(len(ids) / 64)
            ),
        )

    def as_row(self) -> dict:
        return {
            "ids": self.ids.tobytes(),
            "lows": self.lows.tobytes(),
            "slices": self.slices.tobytes(),
        }

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k rows in this block, excluding rows with the query's own id."""
        bit_width, num_dims, num_words = self.slices.shape
        queries = np.pad(queries, [(0, 0), (0, max(0, num_dims - queries.shape[1]))])[
            :, :num_dims
        ]
        if (np.abs(queries) @ (np.abs(self.lows) + 2.0**bit_width)).max() >= 2**63:
            raise OverflowError(
                "Scores don't fit 64 bits; quantise with a smaller scale"
            )
        # Subtracting a value equals adding its complement, up to a constant. The all-zero bitmap pads shorter sums.
        addends = np.concatenate(
            [self.slices, ~self.slices, np.zeros_like(self.slices[:, :1])], axis=1
        )
        score_offsets = queries @ self.lows + np.minimum(queries, 0).sum(axis=1) * (
            (1 << bit_width) - 1
        )
        chunk_size = max(1, _WORDS_PER_CHUNK // num_words)
        for start in range(0, len(queries), chunk_size):
            ids = query_ids[start : start + chunk_size]
            score_slices = _weighted_sum(addends, queries[start : start + chunk_size])
            query_idx, row_idx = _select_top_k(
                score_slices, _pack_bitmaps(self.ids != ids[:, None]), k
            )
            scores = score_offsets[start + query_idx]
            for bit, score_slice in enumerate(score_slices):
                scores += (
                    score_slice[query_idx, row_idx >> 6].view(np.int64)
                    >> (row_idx & 63)
                    & 1
                ) << bit
            yield pa.record_batch(
                {
                    "query_id": ids[query_idx],
                    "vec_id": self.ids[row_idx],
                    "score": scores,
                }
            )


def _weighted_sum(addends: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute sum(|weight| * addend) per query by shift-and-add. Return its bit slices, least significant first."""
    num_dims = weights.shape[1]
    addend_indices = np.arange(num_dims) + num_dims * (weights < 0)
    magnitudes = np.abs(weights)
    padding_idx = 2 * num_dims
    indices_by_shift = []
    for shift in range(int(magnitudes.max()).bit_length()):
        has_bit = magnitudes >> shift & 1
        indices = np.sort(np.where(has_bit, addend_indices, padding_idx), axis=1)
        indices_by_shift.append(indices[:, : max(1, has_bit.sum(axis=1).max())].T)
    score_slices, carries = [], []
    while True:
        shifted = [
            addends[len(score_slices) - shift][indices]
            for shift, indices in enumerate(indices_by_shift)
            if 0 <= len(score_slices) - shift < len(addends)
        ]
        if not shifted and not carries:
            return score_slices
        score_slice, carries = _carry_save_add(np.concatenate(shifted + carries))
        score_slices.append(score_slice)


def _select_top_k(
    score_slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's k highest scores."""
    selected = np.zeros_like(eligible)
    candidates = eligible
    for score_slice in reversed(score_slices):
        tentative = selected | candidates & score_slice
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        candidates = candidates & np.where(exceeds_k, score_slice, ~score_slice)
    # The remaining candidates have equal scores, so break the tie by smallest id.
    tied = _unpack_bitmaps(candidates)
    remaining_slots = k - np.bitwise_count(selected).sum(
        axis=1, keepdims=True, dtype=np.int32
    )
    return np.nonzero(
        _unpack_bitmaps(selected)
        | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        embedding, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(
        F.col("vec_id").cast("bigint"), embedding.alias("embedding")
    )


def _quantize_into_blocks(
    vectors: DataFrame,
    scale: float,
    values_per_block: int,
    serialize_block: Callable[..., dict],
    *columns: str,
) -> DataFrame:
    """Quantise vectors and serialise each (ids, matrix) block of equal-length vectors as one row of binary columns."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                same_length_batch = batch.filter(lengths == length)
                for block in split_batch_by_size(
                    same_length_batch,
                    np.full(len(same_length_batch), length),
                    values_per_block,
                ):
                    values = np.floor(
                        scale * block["embedding"].flatten().to_numpy()
                    ).reshape(len(block), length)
                    if np.abs(values).max(initial=0) >= 2**61:
                        raise OverflowError(
                            "Components don't fit 64 bits; quantise with a smaller scale"
                        )
                    values = (
                        values.astype(np.int64)
                        if length
                        else np.zeros((len(block), 1), np.int64)
                    )
                    yield pa.RecordBatch.from_pylist(
                        [serialize_block(block["vec_id"].to_numpy(), values)]
                    )

    blocks = vectors.mapInArrow(
        build_blocks, ", ".join(f"{name} binary" for name in columns)
    )
    index_in_partition = F.monotonically_increasing_id() % (1 << 33)
    return blocks.withColumns(
        {"task": F.spark_partition_id(), "number_in_task": index_in_partition}
    )


@dataclass(frozen=True)
class BitSlicedIndex:
    """A vector index. `blocks` is a plain DataFrame with one row per `SlicedBlock` and can be saved for reuse."""

    blocks: DataFrame
    scale: float

    @classmethod
    def build(cls, vectors: DataFrame, scale: float = 256) -> "BitSlicedIndex":
        """Index every row of (`vec_id`, `embedding`), with each component x quantised to floor(scale * x).

        Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter vectors are treated
        as zero-padded. Duplicate rows are indexed separately, and other columns are ignored.
        """

        def serialize_block(ids: np.ndarray, values: np.ndarray) -> dict:
            return SlicedBlock.of(ids, values).as_row()

        blocks = _quantize_into_blocks(
            _filter_valid_vectors(vectors),
            scale,
            _VALUES_PER_INDEX_BLOCK,
            serialize_block,
            "ids",
            "lows",
            "slices",
        )
        return cls(stage(blocks), scale)

    def top_k(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's k highest integer inner products as (`query_id`, `rank`, `vec_id`, `score`).

        Queries are validated and quantised like indexed rows, and deduplicated by id, keeping the smallest vector.
        A query never matches its own id, and ties go to the smaller id. If there are fewer than k candidates, all are
        returned, so an empty index or query table gives no rows. Scores that overflow 64 bits raise an error.
        """

        def serialize_block(ids: np.ndarray, values: np.ndarray) -> dict:
            return {"query_ids": ids.tobytes(), "queries": values.tobytes()}

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            )
            for _, tile in groupby(rows, itemgetter("tile")):
                buffered_queries = []
                for row in tile:
                    if row["ids"] is None:
                        ids = np.frombuffer(row["query_ids"], np.int64)
                        buffered_queries.append(
                            (
                                ids,
                                np.frombuffer(row["queries"], np.int64).reshape(
                                    len(ids), -1
                                ),
                            )
                        )
                    else:
                        block = SlicedBlock.from_row(row)
                        yield from (
                            pa.concat_batches(list(block.search(*query_block, k)))
                            for query_block in buffered_queries
                        )

        unique_queries = stage(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        # Coalesce so a small query set isn't split into many tiny blocks, each paired with every index block.
        num_values = unique_queries.agg(F.sum(F.size("embedding"))).first()[0] or 1
        coalesced = unique_queries.coalesce(
            math.ceil(num_values / _VALUES_PER_QUERY_BLOCK)
        )
        query_blocks = stage(
            _quantize_into_blocks(
                coalesced,
                self.scale,
                _VALUES_PER_QUERY_BLOCK,
                serialize_block,
                "query_ids",
                "queries",
            )
        )
        candidates = _replicate_into_tiles(self.blocks, query_blocks).mapInArrow(
            search_tiles, "query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _replicate_into_tiles(
    index_blocks: DataFrame, query_blocks: DataFrame
) -> DataFrame:
    """Replicate blocks across a grid so that each (query block, index block) pair occurs in exactly one `tile`.

    Query blocks sort first in a tile, so a task buffers only those and streams the index blocks. Nothing is broadcast.
    """
    max_partitions = shuffle_partitions(index_blocks.sparkSession)
    num_index_blocks = index_blocks.count()
    lane_counts = {
        "index_lane": max(
            1,
            math.ceil(num_index_blocks / _BLOCKS_PER_TILE),
            min(2 * num_index_blocks, max_partitions),
        ),
        "query_lane": max(1, math.ceil(query_blocks.count() / _BLOCKS_PER_TILE)),
    }

    def replicate_blocks(
        blocks: DataFrame, lane_col: str, replica_col: str
    ) -> DataFrame:
        # Number the blocks round-robin across partitions to balance the lanes.
        block_number = F.col("number_in_task") * blocks.agg(
            F.max("task") + 1
        ).scalar() + F.col("task")
        with_lane = blocks.withColumn(lane_col, block_number % lane_counts[lane_col])
        return with_lane.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(lane_counts[replica_col] - 1))),
        )

    replicated = union_by_name(
        [
            replicate_blocks(index_blocks, "index_lane", "query_lane"),
            replicate_blocks(query_blocks, "query_lane", "index_lane"),
        ]
    )
    tiles = replicated.withColumn(
        "tile", F.col("query_lane") * lane_counts["index_lane"] + F.col("index_lane")
    ).drop(*lane_counts)
    num_partitions = min(math.prod(lane_counts.values()), max_partitions)
    partitioned = tiles.repartitionById(
        num_partitions, (F.col("tile") % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("tile", F.col("ids").isNotNull())


def run_top_inner_products(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top k neighbours by quantised inner product for each embedding with an id divisible by `query_every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return BitSlicedIndex.build(vectors).top_k(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )

import math

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import bitsliced
from leadloom.llm.bitsliced import BitSlicedIndex, SlicedBlock, run_top_inner_products
from tests.llm.support import (
    query_duckdb,
    make_dataframe,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import explain_plan


def assert_equals_sql(actual_df, data_dir: str) -> None:
    expected = query_duckdb(data_dir, "top_inner_products").to_pylist()
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        tuple(row.values()) for row in expected
    )


@pytest.mark.parametrize(
    ("rows", "size", "k"),
    [(1, 5, 3), (63, 1, 5), (64, 200, 1), (700, 2, 20), (130, 10**8, 200)],
)
def test_bitmap_arithmetic_matches_integer_arithmetic(rows, size, k):
    rng = np.random.default_rng(rows)
    ids = rng.permutation(rows)
    vectors = rng.integers(-size, size + 1, (rows, 9))
    queries = np.vstack([rng.integers(-size, size + 1, (40, 9)), np.zeros((1, 9), int)])
    block = SlicedBlock.from_row(SlicedBlock.of(ids, vectors).as_row())
    actual = pa.Table.from_batches(
        block.search(np.arange(len(queries)), queries, k)
    ).to_pylist()
    expected = {
        (query_id, vec_id, -neg_score)
        for query_id, query in enumerate(queries)
        for neg_score, vec_id in sorted(
            pair for pair in zip(-(vectors @ query), ids) if pair[1] != query_id
        )[:k]
    }
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_search_raises_on_64_bit_score_overflow():
    vectors = np.full((2, 4), 2**40)
    with pytest.raises(OverflowError):
        list(SlicedBlock.of(np.arange(2), vectors).search(np.arange(2), vectors, 1))


def test_sample_search_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(run_top_inner_products(spark, sample_dir), sample_dir)


def test_handles_ties_and_edge_case_vectors_across_blocks_and_tiles(
    spark, tmp_path, monkeypatch
):
    for name, value in {
        "_VALUES_PER_INDEX_BLOCK": 90,
        "_VALUES_PER_QUERY_BLOCK": 20,
        "_BLOCKS_PER_TILE": 2,
    }.items():
        monkeypatch.setattr(bitsliced, name, value)
    rng = np.random.default_rng(1)
    vectors = [
        (10 * i, (rng.integers(-2, 3, 3) / 300).tolist()) for i in range(-20, 130)
    ]
    invalid = [
        (2000, None),
        (2050, [1.0, None]),
        (2100, [math.nan]),
        (2101, [-math.inf, 9.0]),
        (None, [9.0, 9.0]),
    ]
    edge_cases = [
        (3000, []),
        (3050, [0.5]),
        *[(3001, [-0.3, 0.2, 0.1, 7.0])] * 2,
        (0, [0.1, 0.1, 0.1]),
    ]
    data_dir = write_corpus(
        tmp_path, embeddings=[*edge_cases, *vectors[::-1], *invalid]
    )
    result_df = run_top_inner_products(spark, data_dir)
    assert_equals_sql(result_df, data_dir)
    assert not any(
        node in explain_plan(result_df) for node in ("Broadcast", "Cartesian", "Join")
    )


def test_top_k_handles_fewer_than_k_rows_and_empty_input(spark):
    vectors_df = with_conflicting_columns(
        make_dataframe(spark, "embeddings", [(1, [0.5]), (2, [-0.001])]),
        "score rank ids query_id",
    )
    assert sorted(BitSlicedIndex.build(vectors_df).top_k(vectors_df, 5).collect()) == [
        (1, 1, 2, -128),
        (2, 1, 1, -128),
    ]
    empty_df = make_dataframe(spark, "embeddings", [])
    assert BitSlicedIndex.build(empty_df).top_k(empty_df, 5).collect() == []

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadloom.llm import packing
from leadloom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    assign_pieces_to_sequences,
    pack_documents,
    pack_examples,
)
from leadloom.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_text,
    stored_rows,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "doc_id bigint, turns array<struct<text: string, learn: boolean>>"


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequences_within(pieces: list, limits: SequenceLimits) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_tokens <= limits.tokens
        assert (
            len(sequence) <= limits.segments
            and sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
        )
    return sequences


def test_dot_product_heuristic_pairs_complementary_pieces():
    # Packing by length alone would group the two prompts and put each response in its own sequence.
    tokens = np.array([5, 5, 4, 4])
    loss_tokens = np.array([0, 0, 4, 4])
    sequences = assign_pieces_to_sequences(
        tokens, loss_tokens, SequenceLimits(tokens=10, segments=4, loss_tokens=4)
    )
    assert sorted(map(sorted, sequences)) == [[0, 2], [1, 3]]


def test_segment_limit_is_enforced_independently():
    sequences = assign_pieces_to_sequences(
        np.ones(7, int), np.zeros(7, int), SequenceLimits(tokens=100, segments=3)
    )
    assert list(map(len, sequences)) == [3, 3, 1]


def test_instruction_packing_respects_all_limits_and_preserves_tokens(
    spark, encode, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_AT_ONCE", 64)
    rng = Random(3)
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=24)
    # Synthetic chat turns: the prompt is masked, so only the response contributes to the loss.
    chats = [
        (
            i,
            [
                (random_text(i, rng.randint(0, 15)), False),
                (random_text(-i, rng.randint(0, 9)), True),
            ],
        )
        for i in range(150)
    ]
    edge_cases = [
        (200 + i, [(text, True), ("so", None)])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    examples = [
        *chats,
        *edge_cases,
        chats[0],
        (None, [("no id", True)]),
        (300, []),
        (301, None),
    ]
    examples_df = with_conflicting_columns(
        make_dataframe(spark, EXAMPLES_SCHEMA, examples),
        "ids start offset sequence_id text",
    )
    packed_df = pack_examples(
        examples_df, resolve_tokenizer_path("word_bpe_49k.json"), limits
    )
    pieces = packed_df.collect()
    sequences = sequences_within(pieces, limits)

    expected, doc_ids_within_limits = Counter(), set()
    for doc_id, turns in examples:
        tokens = [
            (token, bool(learn))
            for text, learn in turns or []
            for token in encode(text)
        ]
        expected.update(
            (doc_id, len(tokens), position, *token)
            for position, token in enumerate(tokens)
        )
        if (
            len(tokens) <= limits.tokens
            and sum(learn for _, learn in tokens) <= limits.loss_tokens
        ):
            doc_ids_within_limits.add(doc_id)
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, position, token, bool(learn))
        for piece in pieces
        for position, (token, learn) in enumerate(
            zip(np.frombuffer(piece.ids, "<u4"), piece.loss_mask), piece.start
        )
    )
    assert all(
        piece.length == piece.doc_tokens
        for piece in pieces
        if piece.doc_id in doc_ids_within_limits
    )

    assembled = assemble_sequences(packed_df, limits.tokens, pad_id=9).collect()
    assert len(assembled) == len(sequences)
    for row in assembled:
        ids = b"".join(piece.ids for piece in sequences[row.sequence_id])
        assert row.ids == ids + b"\x09\0\0\0" * (
            limits.tokens - sum(row.segment_lengths)
        )
        assert row.loss_mask == b"".join(
            piece.loss_mask for piece in sequences[row.sequence_id]
        ).ljust(64, b"\0")


def test_sample_documents_are_packed_with_little_padding(spark, sample_dir, encode):
    pieces = packing.run_packed_sequences(spark, sample_dir).collect()
    tokens_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in stored_rows(sample_dir, "documents")
    }
    expected = [
        (
            doc_id,
            start,
            len(tokens),
            zlib.crc32(np.array(tokens[start : start + 4096], "<u4")),
        )
        for doc_id, tokens in sorted(tokens_by_doc.items())
        for start in range(0, len(tokens), 4096)
    ]
    assert (
        sorted(
            (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
            for piece in pieces
        )
        == expected
    )
    assert sum(map(len, tokens_by_doc.values())) > 0.99 * 4096 * len(
        sequences_within(pieces, SequenceLimits())
    )


def test_long_texts_use_more_tasks_than_shuffle_partitions(spark, encode, monkeypatch):
    monkeypatch.setattr(packing, "MOST_SHARE_BYTES", 10_000)
    text = random_text(1, 2000)[:4999]
    packed_df = pack_documents(
        make_dataframe(spark, "documents", [(i, text) for i in range(12)]).coalesce(1)
    )
    pieces = packed_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(piece.task for piece in pieces) == dict.fromkeys(range(6), 2)
    assert sorted((piece.doc_id, piece.length) for piece in pieces) == [
        (i, len(encode(text))) for i in range(12)
    ]
    sequences_within(pieces, SequenceLimits())


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_dataframe(spark, "documents", [])).collect() == []

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadloom.llm.token_streams import (
    StreamLayout,
    TokenSequences,
    read_token_streams,
    run_token_stream_round_trip,
    write_token_streams,
)
from leadloom.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_text,
    stored_rows,
    with_conflicting_columns,
)

# Listed in the expected write order.
DOCUMENTS = [
    (None, "no id"),
    (-5, "a"),
    (-5, "b"),
    (-5, "b"),
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + i, random_text(i, i % 23)) for i in range(150)),
    (2**62, random_text("long", 5000)),
]
LAYOUT = StreamLayout(
    sequence_length=16, sequences_per_batch=3, tokens_per_file=500, pad_id=7
)


def reference_encode(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "documents", DOCUMENTS[::-1]), "key range ids start"
    ).repartition(3)
    write_token_streams(
        docs_df,
        str(output_dir),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        LAYOUT,
        ranges=12,
    )
    return output_dir


def test_round_trip_preserves_document_tokens_and_order(spark, folder):
    rows = read_token_streams(spark, str(folder)).orderBy("start").collect()
    expected = reference_encode([text for _, text in DOCUMENTS])
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in DOCUMENTS]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )


def test_files_are_arrow_ipc_streams_with_only_trailing_padding(folder):
    tables = [
        pa.ipc.open_stream(path).read_all()
        for path in map(str, sorted(folder.glob("*.arrows")))
    ]
    assert len(tables) > 5
    for table in tables:
        assert table.schema.types[:2] == [
            pa.list_(pa.uint16(), 16),
            pa.list_(pa.bool_(), 16),
        ]
        ids, mask = (
            np.array(table[name].to_pylist())
            for name in ("input_ids", "attention_mask")
        )
        assert mask[:-1].all() and mask[-1, 0] and (ids[~mask] == 7).all()


def test_sequences_support_zero_copy_random_access(folder):
    sequences = TokenSequences(folder.as_uri())
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [sequences[index] for index in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before
    unpadded_tokens = [
        token
        for ids, mask in reversed(reversed_sequences)
        for token in ids.filter(mask).to_pylist()
    ]
    assert unpadded_tokens == [
        token
        for ids in reference_encode([text for _, text in DOCUMENTS])
        for token in ids
    ]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_empty_input_writes_no_sequences(spark, tmp_path):
    write_token_streams(
        make_dataframe(spark, "documents", []),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )
    assert read_token_streams(spark, str(tmp_path)).isEmpty() and not len(
        TokenSequences(tmp_path.as_uri())
    )


def test_sample_document_checksums_match_reference(spark, tiny_dir):
    documents = sorted(
        stored_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"]
    )
    encoded_docs = reference_encode([row["text"] for row in documents])
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, start in zip(
            documents, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]
    assert (
        sorted(map(tuple, run_token_stream_round_trip(spark, tiny_dir).collect()))
        == expected
    )

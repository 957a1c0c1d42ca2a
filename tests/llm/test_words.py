import json
import string
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadloom.llm.arrays import iter_text_slices
from leadloom.llm.tokens import TextEncoder, resolve_tokenizer_path
from leadloom.llm.words import Words, words_of
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, random_text, split_words


def random_texts(count: int) -> list[str]:
    rng = Random(1)
    fragments = [
        *"ab Z.,'\n\t1!é\u00a0\u2003\u3000\u0085\u0301ΣД中",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
        "\r\n",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


def test_spark_and_arrow_word_splitting_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, *random_texts(300)]
    expected = list(map(split_words, texts))
    words_df = make_dataframe(spark, "text string", [(text,) for text in texts]).select(
        words_of(F.col("text"))
    )
    assert [row[0] for row in words_df.collect()] == expected
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    decoded_words = [
        bytes(words.data[start : start + length]).decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    assert [
        decoded_words[start:end] for start, end in pairwise(words.offsets)
    ] == expected


def test_word_hash_uses_every_byte_and_is_context_independent():
    distinct_words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
        for char in "ab\0"
    }
    separate_hashes, joined_hashes = (
        Words.of(pa.array(texts)).hashes()
        for texts in (sorted(distinct_words), [" ".join(sorted(distinct_words))])
    )
    assert len(set(separate_hashes)) == len(distinct_words) and list(
        separate_hashes
    ) == list(joined_hashes)


def test_batch_slicing_does_not_split_texts():
    batch = pa.record_batch({"text": ["abc", None, "d" * 50, "", "ef", "ghij"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in iter_text_slices([batch, batch[:0]], limit=5)
    ]
    assert slices == [["abc", None, "d" * 50], ["", "ef"], ["ghij"]]


def assert_encoding_matches_library(encoder: TextEncoder, tokenizer: Tokenizer) -> None:
    boundary_cases = [
        f"so{char}{suffix} a{char}b"
        for char in string.printable
        for suffix in ("", char, "s", "'s", "\n")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 2000),
        *random_texts(5000),
        *boundary_cases,
        None,
    ]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    for _ in ("with an empty memory", "with a full one"):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = TextEncoder(resolve_tokenizer_path(name), memory_bytes=1000)
    assert encoder.by_words
    assert_encoding_matches_library(
        encoder, Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    )


def test_falls_back_to_full_text_encoding_when_tokens_can_span_words(tmp_path):
    tokenizer_config = json.loads(
        resolve_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(tokenizer_config))
    encoder = TextEncoder(tmp_path / "unsplit.json")
    assert not encoder.by_words
    assert_encoding_matches_library(
        encoder, Tokenizer.from_str(json.dumps(tokenizer_config))
    )

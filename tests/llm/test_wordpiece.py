from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from leadloom.llm.tokens import resolve_tokenizer_path
from leadloom.llm.wordpiece import (
    UNKNOWN,
    PieceAutomaton,
    count_word_pieces,
    run_word_piece_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_text,
    split_words,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import explain_plan


def greedy_count(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int:
    n_pieces = 0
    while word:
        match_lengths = [
            len(piece)
            for piece in (continuation_pieces if n_pieces else initial_pieces)
            if word.startswith(piece)
        ]
        if not match_lengths:
            return UNKNOWN
        word, n_pieces = word[max(match_lengths) :], n_pieces + 1
    return n_pieces


@pytest.mark.parametrize("seed", range(10))
def test_automaton_agrees_with_greedy_longest_match(seed):
    rng = Random(seed)

    def generate_strings(count: int, max_length: int) -> set[bytes]:
        return {
            bytes(rng.choices(b"abc", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    initial_pieces = generate_strings(30, 6)
    continuation_pieces = generate_strings(30, 6)
    words = sorted(generate_strings(1500, 14))
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    assert list(map(automaton.count, words)) == [
        greedy_count(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_automaton_runs_in_linear_time_on_greedy_worst_case():
    pieces = [b"a", b"a" * 20_000 + b"b"]
    assert PieceAutomaton(pieces, pieces).count(b"a" * 500_000) == 500_000


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocab = [
        "[UNK]",
        *"bdfgklmnpx",
        "one",
        "dé",
        "ba",
        "bade",
        *(f"##{suffix}" for suffix in [*"aeioubdx", "jà", "ade"]),
    ]
    model = WordPiece(
        {token: token_id for token_id, token in enumerate(vocab)},
        max_input_chars_per_word=10**6,
    )
    Tokenizer(model).save(str(tmp_path / "pieces.json"))
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 1000]
    rows = [
        *enumerate([*texts, "x" * 300, random_text(1, 20_000)]),
        (3, "one"),
        (None, "badebad"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        pieces = [
            token.value for word in split_words(text) for token in model.tokenize(word)
        ]
        expected[
            doc_id, len(split_words(text)), len(pieces), pieces.count("[UNK]")
        ] += 1
    automaton = PieceAutomaton.from_file(tmp_path / "pieces.json")
    counts_df = count_word_pieces(
        with_conflicting_columns(
            make_dataframe(spark, "documents", rows), "n_tokens n_words"
        ),
        automaton,
    )
    assert Counter(
        map(tuple, counts_df.collect())
    ) == expected and "Exchange" not in explain_plan(counts_df)
    assert (
        count_word_pieces(make_dataframe(spark, "documents", []), automaton).collect()
        == []
    )


def test_byte_level_vocabulary_produces_no_unknown_tokens(spark, tiny_dir):
    automaton = PieceAutomaton.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert [
        automaton.count(word)
        for word in (b"", b"information", b"information,", b"\0\xff")
    ] == [0, 1, 2, 2]
    words_by_doc = {
        row["doc_id"]: split_words(row["text"])
        for row in stored_rows(tiny_dir, "documents")
    }
    expected = [
        (doc_id, len(words), sum(automaton.count(word.encode()) for word in words), 0)
        for doc_id, words in words_by_doc.items()
    ]
    assert sorted(run_word_piece_counts(spark, tiny_dir).collect()) == sorted(expected)
    with pytest.raises(ValueError):
        PieceAutomaton.from_file(resolve_tokenizer_path("word_bpe_49k.json"))

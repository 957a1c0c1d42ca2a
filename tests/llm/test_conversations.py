from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Tokenizer

from leadloom.llm.conversations import conversation_examples, run_packed_conversations
from leadloom.llm.packing import VOCABULARY_FILE
from leadloom.llm.tokens import END_ID, resolve_tokenizer_path
from tests.llm.support import (
    make_dataframe,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)


def test_orders_turns_and_separates_null_or_conflicting_keys(large_spark):
    # Synthetic chat turns.
    rows = [
        (1, 1, "assistant", "answer"),
        (1, 0, "user", "question"),
        (1, 0, "user", "question"),
        (1, 2, None, None),
        (1, None, "assistant", "unnumbered"),
        (None, 0, "user", "stray"),
        (None, 1, "assistant", "stray"),
        (2, 0, "assistant", "yes"),
        (2, 0, "assistant", "no"),
        *((3, turn, "user", str(turn)) for turn in range(6)),
    ]
    turns_df = with_conflicting_columns(
        make_dataframe(large_spark, "conversations", rows),
        "turns wording chosen doc_id learn",
    )
    examples = conversation_examples(turns_df, turns_per_example=4).collect()
    assert Counter(
        (row.doc_id, *((turn.text, turn.learn) for turn in row.turns))
        for row in examples
    ) == Counter(
        [
            (1, ("question", False), ("answer", True), (None, False)),
            (1, ("unnumbered", True)),
            (None, ("stray", False)),
            (None, ("stray", True)),
            (2, ("yes", True)),
            (2, ("no", True)),
            (3, ("0", False), ("1", False), ("2", False), ("3", False)),
            (3, ("4", False), ("5", False)),
        ]
    )


def test_packing_round_trips_sample_conversations_within_limits(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(VOCABULARY_FILE)))
    expected = defaultdict(list)
    for row in sorted(
        stored_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            END_ID,
        ]
        expected[row["conv_id"]] += [
            (token_id, row["role"] == "assistant") for token_id in token_ids
        ]

    segments = []
    for row in run_packed_conversations(
        spark, sample_dir, tokens=16384, segments=20, loss_tokens=13000
    ).collect():
        tokens = list(
            zip(
                np.frombuffer(row.ids, "<u4").tolist(),
                map(bool, row.loss_mask),
                strict=True,
            )
        )
        assert (
            len(tokens) == 16384
            and len(row.segment_lengths) <= 20
            and sum(row.loss_mask) <= 13000
        )
        segments += [
            tokens[start:end]
            for start, end in pairwise(accumulate(row.segment_lengths, initial=0))
        ]
    assert sorted(segments) == sorted(expected.values())


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert run_packed_conversations(spark, write_corpus(tmp_path)).collect() == []

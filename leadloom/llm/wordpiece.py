"""Count greedy WordPiece tokens in a single pass over each word, without materialising the tokens.

Implements the automaton of Song, Salcianu, Song, Dopson and Zhou (Fast WordPiece Tokenization, 2021). When the
vocabulary trie has no edge for the next byte, a failure link points to the state reached after popping the longest
matches so far. Each link stores the number of pieces it pops, so no backtracking is needed.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.arrays import lengths_to_offsets, iter_text_slices
from leadloom.llm.sharing import broadcast_model
from leadloom.llm.tables import read_corpus_table
from leadloom.llm.tokens import resolve_tokenizer_path

UNKNOWN = -1
_WORD_START, _WITHIN_WORD, _DEAD_END = 0, 1, -1
# Each distinct word is tokenized once per slice, so large slices avoid most of the repeated work.
_SLICE_BYTES = 8 << 20


class PieceAutomaton:
    """Vocabulary trie with failure links, built from word-initial and continuation pieces given as bytes."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        self._edges: list[dict[int, int]] = [{}, {}]
        terminals = {
            self._insert(_WORD_START, piece) for piece in initial_pieces if piece
        }
        terminals |= {
            self._insert(_WITHIN_WORD, piece) for piece in continuation_pieces if piece
        }
        self._links, self._pops = [_DEAD_END] * len(self._edges), [0] * len(self._edges)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for byte, state in self._edges[parent].items():
                self._links[state], self._pops[state] = (
                    (_WITHIN_WORD, 1)
                    if state in terminals
                    else self._fail(parent, byte)
                )
                queue.append(state)

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceAutomaton":
        """Build an automaton from a `tokenizers` file with a WordPiece or byte-level BPE vocabulary.

        A WordPiece vocabulary is used as is. In a byte-level one, tokens with a leading space are word-initial and
        the rest are continuations. Any single byte can also start a word, so no word is out of vocabulary.
        """
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if prefix := (model.get("continuing_subword_prefix") or "").encode():
            pieces = [token.encode() for token in model["vocab"]]
            continuation_pieces = [
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ]
            return cls(
                (piece for piece in pieces if not piece.startswith(prefix)),
                continuation_pieces,
            )
        alphabet = _byte_level_alphabet()
        if (
            model["type"] != "BPE"
            or model.get("end_of_word_suffix")
            or not alphabet.keys() <= model["vocab"].keys()
        ):
            raise ValueError(
                f"{path} holds neither a WordPiece nor a byte-level vocabulary"
            )
        pieces = [
            bytes(map(alphabet.get, token))
            for token in model["vocab"]
            if alphabet.keys() >= set(token)
        ]
        initial_pieces = [
            piece.removeprefix(b" ")
            for piece in pieces
            if piece.startswith(b" ") or len(piece) == 1
        ]
        return cls(
            initial_pieces, (piece for piece in pieces if not piece.startswith(b" "))
        )

    def count(self, word: bytes) -> int:
        """Return the word's piece count under greedy longest-match tokenization, or UNKNOWN if matching fails."""
        edges = self._edges
        links = self._links
        pops = self._pops
        state, num_pieces = _WORD_START, 0
        for byte in word:
            while byte not in edges[state]:
                state, num_pieces = links[state], num_pieces + pops[state]
                if state == _DEAD_END:
                    return UNKNOWN
            state = edges[state][byte]
        while state > _WITHIN_WORD:
            state, num_pieces = links[state], num_pieces + pops[state]
        return UNKNOWN if state == _DEAD_END else num_pieces

    def _insert(self, state: int, piece: bytes) -> int:
        for byte in piece:
            if byte not in self._edges[state]:
                self._edges[state][byte] = len(self._edges)
                self._edges.append({})
            state = self._edges[state][byte]
        return state

    def _fail(self, parent: int, byte: int) -> tuple[int, int]:
        """Compute the failure link and pop count of a non-terminal state from those of shallower states."""
        state = self._links[parent]
        pop_count = self._pops[parent]
        while state != _DEAD_END and byte not in self._edges[state]:
            state, pop_count = self._links[state], pop_count + self._pops[state]
        return (
            (_DEAD_END, 0)
            if state == _DEAD_END
            else (self._edges[state][byte], pop_count)
        )


def _byte_level_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes encode as themselves, the rest from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped)
    }


def count_word_pieces(documents: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Compute `n_words`, `n_tokens` and `n_unknown` for each (`doc_id`, `text`) row, without a shuffle.

    An unknown word counts as one token, null and empty texts have zero counts, and word length is unlimited. Returns
    one row per input row, including duplicates and regardless of id, so empty input gives empty output. Other columns
    are ignored.
    """
    broadcast_automaton = broadcast_model(documents.sparkSession, automaton)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            # Leading or trailing whitespace produces an empty string, which has zero pieces.
            word_lists = pc.ascii_split_whitespace(batch["text"].fill_null(""))
            words = word_lists.flatten().dictionary_encode()
            unique_words = words.dictionary.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            piece_counts = np.fromiter(
                map(broadcast_automaton.value.count, unique_words),
                np.int32,
                len(unique_words),
            )[words.indices.to_numpy()]
            word_stats = {
                "n_words": piece_counts != 0,
                "n_tokens": np.abs(piece_counts),
                "n_unknown": piece_counts == UNKNOWN,
            }
            totals = {
                name: np.diff(lengths_to_offsets(value)[word_lists.offsets.to_numpy()])
                for name, value in word_stats.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **totals})

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        count_tokens, "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"
    )


def run_word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy word pieces in each document using a byte-level vocabulary."""
    automaton = PieceAutomaton.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return count_word_pieces(read_corpus_table(spark, data_dir, "documents"), automaton)

"""Split text into words on ASCII whitespace, both as Spark expressions and in NumPy for executor-side code."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.llm.arrays import (
    lengths_to_offsets,
    runs,
    splitmix64_finalize,
    text_bytes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_SPACE_WHITESPACE = "\t\n\v\f\r"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: Column) -> Column:
    """Split text into an array of words. Null text gives an empty array."""
    text = F.coalesce(text, F.lit(""))
    # Splitting on a single literal character bypasses the regex engine, which is much faster.
    for whitespace in _NON_SPACE_WHITESPACE:
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("bigint")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte spans. `offsets` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = text_bytes(texts)
        # Insert a separator space before each text, and pad the end so the last word can be read as 8 bytes.
        data = np.insert(
            data, np.concatenate([text_offsets, np.full(8, len(data))]), 0x20
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        return cls(
            data,
            starts,
            ends - starts,
            np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        hashes = self._chunk_hashes(self.starts, self.lengths)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        if long_word_indices.size:
            extra_chunks = (self.lengths[long_word_indices] - 1) // 8
            word_indices = np.repeat(long_word_indices, extra_chunks)
            byte_offsets = 8 * runs(np.ones_like(long_word_indices), extra_chunks)
            chunk_hashes = self._chunk_hashes(
                self.starts[word_indices] + byte_offsets,
                self.lengths[word_indices] - byte_offsets,
            )
            hashes[long_word_indices] += np.add.reduceat(
                chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
            )
        return hashes

    def ngrams(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word, truncated at the end of its text."""
        next_hashes, ngram_hashes = hashes, hashes
        last_word_indices = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        for _ in range(size - 1):
            next_hashes = np.roll(next_hashes, -1)
            next_hashes[last_word_indices] = 0
            ngram_hashes = splitmix64_finalize(ngram_hashes) + next_hashes
        return ngram_hashes

    def _chunk_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return splitmix64_finalize(
            (uint64_windows[starts] << excess_bits)
            + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO
        )

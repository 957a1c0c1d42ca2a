"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2021).

Classic MinHash needs one permutation per coordinate. C-MinHash needs only two: sigma permutes the elements once, and
coordinate k is the minimum of pi, circularly shifted by k, over the permuted set. An element's values under all shifts
are contiguous in pi, so a full signature is the column-wise minimum of slices of a single array.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from leadloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    splitmix64_finalize,
    iter_text_slices,
)
from leadloom.llm.sharing import broadcast_model
from leadloom.llm.words import Words

_ELEMENTS_PER_CHUNK = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.
    The band size is the largest for which a pair exactly at the threshold has a false negative probability of at most
    `max_miss_chance`; more similar pairs are even less likely to be missed. Shingles are hashed into 2^`universe_bits`
    elements for the signature only. Verification uses their full 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(80, 100)
    coordinates: int = 192
    max_miss_chance: float = 1e-6
    universe_bits: int = 20
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.miss_chance(1) > self.max_miss_chance:
            raise ValueError(
                f"{self.coordinates} coordinates can't find pairs at a threshold of {self.threshold}"
            )

    def miss_chance(self, band_size: int) -> float:
        return (1 - float(self.threshold) ** band_size) ** (
            self.coordinates // band_size
        )

    @property
    def band_size(self) -> int:
        return max(
            size
            for size in range(1, self.coordinates + 1)
            if self.miss_chance(size) <= self.max_miss_chance
        )


class CirculantMinHash:
    def __init__(self, similarity: SimilarityConfig):
        rng = np.random.default_rng(similarity.seed)
        universe_size = 1 << similarity.universe_bits
        self.coordinates = similarity.coordinates
        self.band_size = similarity.band_size
        self.sigma = rng.permutation(universe_size).astype(np.uint32)
        # Append the start of pi to its end so that every circular shift is a contiguous slice.
        self.pi = np.resize(
            rng.permutation(universe_size).astype(np.uint32),
            universe_size + self.coordinates - 1,
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set, where coordinate k is the minimum of pi(sigma(x) + k) over its elements x."""
        shifts = sliding_window_view(self.pi, self.coordinates)
        signatures = np.full((len(sets), self.coordinates), len(self.sigma), np.uint32)
        for signature, shingles in zip(signatures, sets):
            permuted = self.sigma[shingles & (len(self.sigma) - 1)]
            for start in range(0, len(permuted), _ELEMENTS_PER_CHUNK):
                np.minimum(
                    signature,
                    shifts[permuted[start : start + _ELEMENTS_PER_CHUNK]].min(axis=0),
                    out=signature,
                )
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature, together with its band index, into an LSH bucket key."""
        num_bands = self.coordinates // self.band_size
        keys = splitmix64_finalize(np.arange(1, num_bands + 1, dtype=np.uint64))
        for row in range(self.band_size):
            keys = splitmix64_finalize(
                keys + signatures[:, row : num_bands * self.band_size : self.band_size]
            )
        return keys.view(np.int64)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes after ASCII lowercasing.

    A text with at least one but fewer than `shingle_words` words is treated as a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    ngrams = words.ngrams(words.hashes(), shingle_words).view(np.int64)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        hashes = np.sort(
            ngrams[start : min(end, max(start + 1, end - shingle_words + 1))]
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def _compute_fingerprints(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets],
        pa.binary(),
    )


def sketch_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute `n_shingles`, the shingle set's `fingerprint` and the LSH `buckets` for each (`doc_id`, `text`) row."""
    minhash = broadcast_model(documents.sparkSession, CirculantMinHash(similarity))

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            buckets = minhash.value.buckets(minhash.value.signatures(sets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.fromiter(map(len, sets), np.int64),
                    "fingerprint": _compute_fingerprints(sets),
                    "buckets": to_list_array(
                        buckets.ravel(), np.arange(len(sets) + 1) * buckets.shape[1]
                    ),
                }
            )

    return documents.mapInArrow(
        sketch_partition,
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )


def shingle_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the full set of `shingles` and its `fingerprint` for each (`doc_id`, `text`) row."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            shingles = to_list_array(
                np.concatenate(sets),
                lengths_to_offsets(np.fromiter(map(len, sets), np.int64)),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _compute_fingerprints(sets),
                    "shingles": shingles,
                }
            )

    return documents.mapInArrow(
        shingle_partition, "doc_id bigint, fingerprint binary, shingles array<bigint>"
    )

"""Encode text as token ids with the `tokenizers` library, caching results to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from leadloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    text_bytes,
)

END_ID = 2
ID_TYPE = np.dtype("<u4")
# Larger slices contain more repeated words, so encoding uses a larger slice size than other operations.
ENCODING_SLICE_BYTES = 2 << 20

_ID_LIST_TYPE = pa.list_(pa.uint32())
_PARTS_PER_CALL = 128
_SPLIT_CHARS = '.,;:!?)"*#$%&\n'
# Pre-tokenizer patterns that guarantee a token boundary at every offset returned by `_find_split_offsets`.
_WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
# Normalizers that give the same result whether they are applied before or after splitting the text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name)


class TextEncoder:
    """A caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)` but is several times faster.

    If the tokenizer config guarantees that no token spans two words, texts are split into words and only cache misses
    are tokenized. Otherwise, texts are tokenized whole. Broadcast the encoder so that executors don't need the
    tokenizer file and each worker reuses one cache of about `memory_bytes` across its tasks.
    """

    def __init__(self, path: str | Path, memory_bytes: int = 32 << 20):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._memory_bytes = memory_bytes
        self._known = pa.table(
            {"part": pa.array([], pa.string()), "ids": pa.array([], _ID_LIST_TYPE)}
        )
        self.by_words = _encodes_word_by_word(json.loads(self._definition))
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it. Null text is treated as empty."""
        data, text_offsets = text_bytes(texts)
        split_offsets = (
            _find_split_offsets(data, text_offsets)
            if self.by_words
            else np.unique(text_offsets)
        )
        parts = (
            to_binary_array(data, split_offsets).view(pa.string()).dictionary_encode()
        )
        encoded = self._encode_distinct(parts.dictionary).take(parts.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ].astype(int)

    def encode_with_end(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append `end_id` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_distinct(self, parts: pa.Array) -> pa.Array:
        hit_idx = pc.index_in(self._known["part"], parts)
        cached_ids = self._known["ids"].filter(hit_idx.is_valid())
        hit_idx = hit_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(parts)), hit_idx)
        suffixes = pc.utf8_slice_codeunits(parts.take(miss_idx), 1)
        is_plain = (
            np.asarray(
                pc.and_(
                    pc.starts_with(parts.take(miss_idx), " "),
                    pc.utf8_is_alpha(suffixes),
                )
            )
            & self.by_words
        )
        plain_idx = miss_idx[is_plain]
        other_idx = miss_idx[~is_plain]
        ids = pa.concat_arrays(
            [
                *self._encode_plain_words(parts.take(plain_idx)),
                self._encode_each(parts.take(other_idx)),
            ]
        )
        if self._known.nbytes < self._memory_bytes:
            # Frequent words appear early, so a full cache needs no eviction.
            new_entries = pa.table(
                {"part": parts.take(np.concatenate([plain_idx, other_idx])), "ids": ids}
            )
            self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays([*cached_ids.chunks, ids]).take(
            np.argsort(np.concatenate([hit_idx, plain_idx, other_idx]))
        )

    def _encode_plain_words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode words that consist of a leading space followed by letters.

        Concatenating them halves the encoding cost, and `word_ids` maps each token back to its word.
        """
        for start in range(0, len(words), _PARTS_PER_CALL):
            batch = words[start : start + _PARTS_PER_CALL]
            encoding = self._tokenizer.encode(
                text_bytes(batch)[0].tobytes().decode(), add_special_tokens=False
            )
            lengths = np.bincount(np.array(encoding.word_ids, int))
            split_as_expected = len(lengths) == len(batch)
            ids_per_word = to_list_array(
                np.array(encoding.ids, ID_TYPE), lengths_to_offsets(lengths)
            )
            yield ids_per_word if split_as_expected else self._encode_each(batch)

    def _encode_each(self, parts: pa.Array) -> pa.Array:
        encode_batch = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        encodings = chain.from_iterable(
            map(encode_batch, batched(parts.to_pylist(), _PARTS_PER_CALL))
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries, spaces after non-whitespace, and `_SPLIT_CHARS` after ASCII letters."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    current = padded[3:]
    prev_1 = padded[2:-1]
    prev_2 = padded[1:-2]
    prev_3 = padded[:-3]
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_non_space = (
        (prev_1 > 0x20) & (prev_2 != 0xC2) & ((prev_3 < 0xE1) | (prev_3 > 0xE3))
    )
    after_letter = ((prev_1 | 0x20) >= ord("a")) & ((prev_1 | 0x20) <= ord("z"))
    is_split_char = np.frombuffer(
        current.tobytes().translate(
            bytes(chr(byte) in _SPLIT_CHARS for byte in range(256))
        ),
        bool,
    )
    is_boundary = (current == ord(" ")) & after_non_space | is_split_char & after_letter
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _encodes_word_by_word(config: dict) -> bool:
    def splits_words(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True)
        keeps_matches = (step.get("behavior"), step.get("invert")) in (
            ("Removed", True),
            ("Isolated", False),
        )
        return keeps_matches and step["pattern"].get("Regex") in _WORD_PATTERNS

    def is_split_safe(added_token: dict) -> bool:
        is_context_sensitive = (
            added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
        )
        return not is_context_sensitive and set(added_token["content"]).isdisjoint(
            " " + _SPLIT_CHARS
        )

    pre_tokenizers = _get_component_steps(config.get("pre_tokenizer"), "pretokenizers")
    return (
        any(map(splits_words, pre_tokenizers[:1]))
        and all(
            step["type"] in ("Split", "ByteLevel") and not step.get("add_prefix_space")
            for step in pre_tokenizers
        )
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_component_steps(config.get("normalizer"), "normalizers")
        )
        and all(map(is_split_safe, config.get("added_tokens", [])))
        and not config["model"].get("dropout")
    )

"""NumPy and Arrow helpers for code that runs on executors.

Variable-length rows are stored as one flat array plus `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep slices small: intermediate arrays take about 20 times the memory of the input text.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers, using its published constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat UTF-8 bytes and row offsets of a string array. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each row's raw bytes in an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries. A slice may exceed `limit`, but by less than the size of its last row."""
    _, starts = np.unique(
        lengths_to_offsets(row_sizes)[:-1] // limit, return_index=True
    )
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `limit` bytes in the `text` column. Individual texts are never split."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        )

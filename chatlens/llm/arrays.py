"""Vectorized NumPy helpers for batches of texts or id lists.

A ragged array (list of lists) is stored as flat values plus `offsets`, where list i is
values[offsets[i]:offsets[i + 1]].
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")

# Estimated per-row overhead on top of the text, so that batches of very short texts are bounded too.
ROW_BYTES = 256


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with SplitMix64, using the generator's standard constants."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def derive_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Derive an independent hash for each (hash, salt) pair. Salts are small non-negative integers."""
    return splitmix64(hashes + np.asarray(salts).astype(np.uint64))


def hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to uniform floats in the open interval (0, 1)."""
    return ((hashes >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flat value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + length) for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list in double precision. Empty lists sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if not isinstance(column, pa.ChunkedArray):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def flatten_bytes(
    column: pa.Array | pa.ChunkedArray, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into (bytes, offsets), treating nulls as empty.

    `before` and `after` add an optional prefix and suffix to each value.
    """
    values = to_contiguous_array(column).cast(pa.binary()).fill_null(b"")
    if before or after:
        values = pc.binary_join_element_wise(before, values, after, b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list's raw bytes into one Arrow binary value."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into (start, stop) ranges whose total size exceeds `limit` by at most one item."""
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `max_bytes` to limit memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        for start, stop in chunk_ranges(sizes, max_bytes):
            yield batch.slice(start, stop - start)

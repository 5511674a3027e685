"""Split a batch of texts into words and hash them without allocating a string per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace

from chatlens.llm.arrays import (
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# An odd base is invertible modulo 2**64, so any window's hash can be derived from prefix sums.
_HASH_BASE = 0xD6E8FEB86659FD93


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space. Null becomes an empty string."""
    # The pattern skips single spaces, so typical text needs few replacements.
    collapsed = regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    return coalesce(collapsed, lit(""))


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The words in a batch of texts, stored as byte spans of `data`. A null text has no words.

    `data` concatenates the texts with a space after each, and `bounds` holds their start offsets.
    Words are indexed across the whole batch, and `offsets` gives each text's range of word indices.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.bounds = flatten_bytes(texts, after=b" ")
        word_boundaries = np.flatnonzero(
            np.diff(is_white_space(self.data), prepend=True)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.places

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = splitmix64(
            splitmix64(self.packed(self.starts, lengths)) + lengths.view(np.uint64)
        )
        long_idx = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, chunk_counts)
        byte_offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = self.packed(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_idx] += np.add.reduceat(
            splitmix64(chunks ^ splitmix64(byte_offsets)),
            lengths_to_offsets(chunk_counts)[:-1],
        )
        return hashes

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack the first one to eight bytes of each span of `data` into a uint64."""
        unused_bits = 8 * (8 - np.minimum(lengths, 8))
        return self._eight_bytes[starts] << unused_bits.astype(np.uint64)

    def window_hashes(
        self, starts: np.ndarray, sizes: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Hash the `sizes` words at each word index in `starts`. Seeds give independent hashes."""
        word_hashes = splitmix64(self.hashes ^ np.uint64(seed)) if seed else self.hashes
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(word_hashes * _powers(_HASH_BASE, len(self)), out=prefix_sums[1:])
        inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(self) + 1)[starts]
        return splitmix64(
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers
        )

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

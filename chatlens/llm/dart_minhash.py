"""Weighted minwise hashing with DartMinHash (Christiani, 2020).

Each element defines a unit-rate Poisson process on the (weight, rank) plane, whose points the paper
calls darts. Darts depend only on the element's hash, so they are the same for all sets. A dart hits
a set if its weight coordinate is below the set's weight for that element. Each dart is assigned to
one signature slot, which stores the hit with the lowest rank. The probability that two sets agree
on a slot then equals their weighted Jaccard similarity.

Only low-rank darts are generated, so a signature of k slots for n elements costs about
n + k log k steps instead of n * k.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np

from chatlens.llm.arrays import (
    derive_hashes,
    splitmix64,
    parent_indices,
    concat_ranges,
    hash_to_uniform,
)

# CDF of the Poisson distribution with mean 1, scaled to the range of a 63-bit hash.
_POISSON_CDF = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(15)]) * 2.0**63
).astype("u8")


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of `size` 64-bit values for each weighted set.

    Set i consists of the distinct hashes elements[offsets[i]:offsets[i + 1]] and must not be empty.
    Weights must be positive and finite. Hashing is fastest when they are close to 1.
    """
    set_ids = parent_indices(np.diff(offsets))
    total_weights = np.bincount(set_ids, weights, len(offsets) - 1)
    if not np.all((total_weights > 0) & np.isfinite(total_weights)):
        raise ValueError("every set needs a positive, finite weight")
    min_ranks = np.full((len(total_weights), size), np.inf)
    signatures = np.zeros(min_ranks.shape, np.uint64)

    # Start with enough darts to fill every slot for most sets. Retry the rest with twice as many.
    num_darts = size * (math.log(size) + 2)
    while len(set_ids):
        for element_idx, ranks, dart_ids in _generate_darts(
            elements, weights, num_darts / total_weights[set_ids]
        ):
            slots = set_ids[element_idx] * size + (
                ((dart_ids >> np.uint64(32)).view(np.int64) * size) >> 32
            )
            np.minimum.at(min_ranks.ravel(), slots, ranks)
            min_idx = np.flatnonzero(min_ranks.ravel()[slots] == ranks)
            signatures.ravel()[slots[min_idx]] = dart_ids[min_idx]
        needs_retry = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        num_darts *= 2
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and return one hash per band."""
    # Each dart maps to exactly one slot, so a sum still distinguishes slots and bands.
    return splitmix64(
        signatures.reshape(len(signatures), num_bands, -1).sum(axis=2)
    ).view(np.int64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (element indices, ranks, dart ids) for darts below each element's weight and rank limit.

    Both axes are split into regions at 0, 1, 3, 7, ..., and each region into unit-area cells with a
    Poisson-distributed number of darts. Only cells that overlap the query rectangle are hashed.
    """
    for weight_level, candidate_idx in _iter_regions(weights, np.arange(len(elements))):
        for rank_level, active_idx in _iter_regions(rank_limits, candidate_idx):
            left = 2.0**weight_level - 1
            bottom = 2.0**rank_level - 1
            width = 2.0 ** (weight_level - rank_level)
            num_columns = np.minimum(
                np.ceil((weights[active_idx] - left) / width), 2.0**rank_level
            )
            num_rows = np.minimum(
                np.ceil((rank_limits[active_idx] - bottom) * width), 2.0**weight_level
            )
            num_cells = (num_columns * num_rows).astype(np.int64)

            element_idx = np.repeat(active_idx, num_cells)
            column, row = np.divmod(
                concat_ranges(0, num_cells),
                np.repeat(num_rows.astype(np.int64), num_cells),
            )
            cell_keys = column << 42 | row << 22 | weight_level << 11 | rank_level
            cell_hashes = derive_hashes(elements[element_idx], cell_keys)

            dart_counts = np.searchsorted(_POISSON_CDF, cell_hashes >> np.uint64(1))
            cell_idx = parent_indices(dart_counts)
            dart_ids = derive_hashes(
                cell_hashes[cell_idx], concat_ranges(1, dart_counts)
            )
            ranks = (
                bottom + (row[cell_idx] + hash_to_uniform(splitmix64(dart_ids))) / width
            )
            positions = (
                left
                + (column[cell_idx] + hash_to_uniform(dart_ids << np.uint64(32)))
                * width
            )
            element_idx = element_idx[cell_idx]
            hits = np.flatnonzero(
                (ranks < rank_limits[element_idx]) & (positions < weights[element_idx])
            )
            yield element_idx[hits], ranks[hits], dart_ids[hits]


def _iter_regions(
    extents: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region level along one axis, with the indices of elements whose extent overlaps it."""
    for level in itertools.count():
        indices = indices[extents[indices] > 2.0**level - 1]
        if not len(indices):
            return
        yield level, indices

"""Word shingling and exact weighted Jaccard similarity between texts."""

import numpy as np
import pyarrow as pa

from chatlens.llm.arrays import (
    derive_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from chatlens.llm.words import Words


def count_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (hashes, counts, offsets) for each text's distinct shingles of `shingle_size` words.

    A shorter text, including an empty one, has a single shingle containing all its words.
    """
    words = Words(texts)
    shingles_per_text = np.maximum(words.counts - shingle_size + 1, 1)
    window_sizes = np.repeat(np.minimum(words.counts, shingle_size), shingles_per_text)
    hashes = words.window_hashes(
        concat_ranges(words.offsets[:-1], shingles_per_text), window_sizes
    )
    offsets = lengths_to_offsets(shingles_per_text)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = run_starts(hashes)
    is_first[offsets[:-1]] = True
    first_indices = np.flatnonzero(is_first)
    return (
        hashes[first_indices],
        np.diff(first_indices, append=len(hashes)),
        np.searchsorted(first_indices, offsets),
    )


def numbered_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (hashes, offsets), hashing each shingle with its occurrence index within the text.

    The unweighted Jaccard similarity of these sets equals the weighted Jaccard similarity of the
    shingle counts.
    """
    hashes, counts, offsets = count_shingles(texts, shingle_size)
    return (
        derive_hashes(np.repeat(hashes, counts), concat_ranges(0, counts)),
        lengths_to_offsets(counts)[offsets],
    )


def link_similar(
    texts: pa.Array, cluster_ids: np.ndarray, shingle_size: int, threshold: float
) -> np.ndarray:
    """Merge clusters linked by a pair of similar texts and return each text's cluster id.

    Texts already in the same cluster are not compared, so a group of near duplicates that all
    match its first text needs only one comparison per text.
    """
    hashes, offsets = numbered_shingles(texts, shingle_size)
    set_sizes = np.diff(offsets)
    cluster_ids = cluster_ids.copy()

    # Only shingles that occur in multiple texts can contribute to an intersection.
    _, shingle_ids, doc_frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    offsets = lengths_to_offsets(is_shared)[offsets]
    shared_counts = np.diff(offsets)
    pending = np.flatnonzero(shared_counts / set_sizes >= threshold)

    membership = np.zeros(len(doc_frequencies), np.int32)
    while len(pending) > 1:
        text_index, pending = pending[0], pending[1:]
        max_overlaps = np.minimum(shared_counts[pending], shared_counts[text_index])
        can_match = (
            max_overlaps / (set_sizes[pending] + set_sizes[text_index] - max_overlaps)
            >= threshold
        )
        candidates = pending[
            can_match & (cluster_ids[pending] != cluster_ids[text_index])
        ]
        if len(candidates):
            current_shingles = shingle_ids[
                offsets[text_index] : offsets[text_index + 1]
            ]
            membership[current_shingles] = 1
            hits = membership[
                shingle_ids[
                    concat_ranges(offsets[candidates], shared_counts[candidates])
                ]
            ]
            membership[current_shingles] = 0
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(shared_counts[candidates])[:-1]
            )
            matches = candidates[
                overlaps / (set_sizes[candidates] + set_sizes[text_index] - overlaps)
                >= threshold
            ]
            cluster_ids[np.isin(cluster_ids, cluster_ids[matches])] = cluster_ids[
                text_index
            ]
    return cluster_ids

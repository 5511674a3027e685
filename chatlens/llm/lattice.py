"""Build the tokenization lattice for a batch of texts and sample its paths without replacement.

A path's probability is proportional to the product of its pieces' weights. Adding Gumbel noise to
the log-probabilities and taking the top k paths gives a sample without replacement (Kool et al.,
2019). The noise is drawn top-down, so A* can find those paths without enumerating the rest: a
prefix's priority is the highest perturbed score of any path that extends it. The best completion of
a popped prefix is an ordinary random walk to the end of the text. Every alternative edge along that
walk is enqueued with a Gumbel score truncated at the walk's own score.

The search is vectorized across all texts in a batch. Positions are UTF-8 byte offsets.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chatlens.llm.arrays import (
    to_binary_array,
    derive_hashes,
    flatten_bytes,
    list_sums,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    hash_to_uniform,
)

_STEPS_PER_BATCH = 32


@dataclass(frozen=True)
class PieceTrie:
    """Byte-level trie over the vocabulary.

    moves[state, byte] is the next state or 0, and pieces[state] is the id of the piece ending at
    that state or -1. `lengths` holds each piece's length in bytes. `fallback` holds the
    byte-fallback ids, used for characters that have no piece of their own.
    """

    moves: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    log_weights: np.ndarray
    fallback: np.ndarray


class Sample(NamedTuple):
    """One sampled path per index in `texts`, with its log-probability and perturbed score."""

    texts: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    log_probabilities: np.ndarray
    scores: np.ndarray


class Lattice:
    """Candidate pieces at each position in a batch of texts, with their transition probabilities.

    Pieces never extend from a word into the spaces before the next, so the candidates at a position
    depend only on the remaining suffix of its word. Each distinct suffix is one node, and node 0 is
    the end of a word. A node's edges are first_edge[node]:first_edge[node + 1], longest first.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, bounds: np.ndarray):
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[bounds] = True
        self.bounds = bounds
        self._borders = np.flatnonzero(is_boundary)

        words = to_binary_array(data, self._borders).dictionary_encode()
        suffixes = _SuffixIndex(*flatten_bytes(words.dictionary))
        self._word_nodes = suffixes.whole_words[words.indices.to_numpy()]
        self.first_edge, self.pieces, self.targets = _build_edges(trie, suffixes)
        self.sources = parent_indices(np.diff(self.first_edge))
        self.lengths = trie.lengths[self.pieces]
        self.log_chances = self._log_chances(
            trie.log_weights[self.pieces], suffixes.levels
        )
        self._thresholds = _thresholds(self.first_edge[1:], self.log_chances)

    def walk(
        self, starts: np.ndarray, nodes: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample a path from the given position and node to the end of each text.

        Vectorized across words. Returns the edge chosen at each position, or -1.
        """
        path = np.full(self.bounds[-1], -1, np.int32)
        next_words = np.searchsorted(self._borders, starts)
        counts = np.searchsorted(self._borders, self.bounds[1:]) - next_words
        words = concat_ranges(next_words, counts)
        mid_word = np.flatnonzero(nodes)
        base_seeds = seeds - self.bounds[:-1].astype(np.uint64)
        base_seeds = np.concatenate(
            [base_seeds[mid_word], np.repeat(base_seeds, counts)]
        )
        positions = np.concatenate([starts[mid_word], self._borders[words]])
        nodes = np.concatenate([nodes[mid_word], self._word_nodes[words]])
        while len(nodes):
            draws = splitmix64(base_seeds + positions.view(np.uint64))
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws > self._thresholds[edges])
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending.compress(
                    draws[pending] > self._thresholds[next_edges]
                )
            path[positions] = edges
            active = np.flatnonzero(self.targets[edges] > 0)
            edges = edges[active]
            base_seeds = base_seeds[active]
            nodes = self.targets[edges]
            positions = positions[active] + self.lengths[edges]
        return path

    def _log_chances(self, log_weights: np.ndarray, levels: list[int]) -> np.ndarray:
        """Compute log transition probabilities with a backward pass, shortest suffixes first."""
        log_probs = np.empty(len(log_weights))
        log_z = np.zeros(levels[-1])
        for start, stop in itertools.pairwise(levels):
            edges = slice(self.first_edge[start], self.first_edge[stop])
            nodes = self.sources[edges] - start
            logits = log_weights[edges] + log_z[self.targets[edges]]
            maxima = np.full(stop - start, -np.inf)
            np.maximum.at(maxima, nodes, logits)
            log_z[start:stop] = maxima + np.log(
                np.bincount(nodes, np.exp(logits - maxima[nodes]))
            )
            log_probs[edges] = logits - log_z[start:stop][nodes]
        return log_probs


def best_perturbed_paths(
    lattice: Lattice, seeds: np.ndarray, k: int
) -> tuple[list[Sample], np.ndarray]:
    """Return up to k top-scoring paths per text, and the next-best score (-inf if none is left)."""
    queue = _PrefixQueue(lattice.bounds[:-1], _gumbel_noise(seeds), k)
    samples, paths = [], []
    for rank in range(k):
        popped = queue.pop()
        is_active = np.isfinite(popped["score"])
        branched = np.flatnonzero(is_active & (popped["edge"] >= 0))
        starts = np.where(is_active, popped["position"], lattice.bounds[1:])
        starts[branched] += lattice.lengths[popped["edge"][branched]]
        nodes = np.zeros(len(starts), np.int64)
        nodes[branched] = lattice.targets[popped["edge"][branched]]

        path = lattice.walk(starts, nodes, derive_hashes(seeds, 2 * rank + 1))
        path[popped["position"][branched]] = popped["edge"][branched]
        for parent, parent_path in enumerate(paths):
            children = branched[popped["parent"][branched] == parent]
            text_starts = lattice.bounds[children]
            prefixes = concat_ranges(
                text_starts, popped["position"][children] - text_starts
            )
            path[prefixes] = parent_path[prefixes]
        paths.append(path)

        positions = np.flatnonzero(path >= 0)
        edges = path[positions]
        offsets = np.searchsorted(positions, lattice.bounds)
        log_probs = list_sums(lattice.log_chances[edges], offsets)
        batch = _PathBatch(
            lattice,
            rank,
            positions,
            edges,
            log_probs,
            derive_hashes(seeds, 2 * rank + 2),
        )
        batch.queue_turns(queue, starts, popped)

        texts = np.flatnonzero(is_active)
        ids = lattice.pieces[edges]
        offsets = np.append(offsets[texts], len(edges))
        samples.append(
            Sample(texts, ids, offsets, log_probs[texts], popped["score"][texts])
        )
    return samples, queue.pop()["score"]


# A queued prefix follows the path at index `parent` up to `position`, then branches onto `edge`.
_PREFIX_DTYPE = np.dtype(
    [
        ("score", "f8"),
        ("log_mass", "f8"),
        ("parent", "i8"),
        ("position", "i8"),
        ("edge", "i8"),
    ]
)


class _PrefixQueue:
    """Priority queue of the top k prefixes per text. At most k are popped after the first."""

    def __init__(self, text_starts: np.ndarray, scores: np.ndarray, k: int):
        self._best = np.zeros((len(scores), k), _PREFIX_DTYPE)
        self._best["score"], self._best["edge"] = -np.inf, -1
        self._best["score"][:, 0], self._best["position"][:, 0] = scores, text_starts

    def pop(self) -> np.ndarray:
        head = self._best[:, 0].copy()
        self._best = np.roll(self._best, -1, axis=1)
        self._best["score"][:, -1] = -np.inf
        return head

    def least(self) -> np.ndarray:
        """Return the score a new prefix must exceed to enter each text's queue."""
        return self._best["score"][:, -1]

    def push(self, texts: np.ndarray, prefixes: np.ndarray) -> None:
        num_texts, k = self._best.shape
        above_min = prefixes["score"] > self.least()[texts]
        texts = np.concatenate([np.repeat(np.arange(num_texts), k), texts[above_min]])
        prefixes = np.concatenate([self._best.ravel(), prefixes[above_min]])
        order = np.lexsort([-prefixes["score"], texts])
        group_starts = np.flatnonzero(run_starts(texts[order]))
        self._best = prefixes[order[group_starts[:, None] + np.arange(k)]]


@dataclass(frozen=True)
class _PathBatch:
    """Each text's path at index `number`: the edges chosen at `positions` and its log-probability."""

    lattice: Lattice
    number: int
    positions: np.ndarray
    edges: np.ndarray
    totals: np.ndarray
    seeds: np.ndarray

    def queue_turns(
        self, queue: _PrefixQueue, starts: np.ndarray, popped: np.ndarray
    ) -> None:
        """Enqueue the alternative branches along each path, one chunk of steps at a time.

        All branches after a chunk are represented by their maximum score. Their individual scores
        are sampled, conditioned on that maximum, only if it is high enough to enter the queue.
        """
        steps = np.searchsorted(self.positions, starts)
        stops = np.searchsorted(self.positions, self.lattice.bounds[1:])
        texts = np.flatnonzero(steps < stops)
        log_mass = popped["log_mass"][texts]
        upper_bounds = popped["score"][texts]
        for chunk in itertools.takewhile(lambda _: len(texts), itertools.count()):
            grid = (
                steps[texts, None]
                + chunk * _STEPS_PER_BATCH
                + np.arange(_STEPS_PER_BATCH)
            )
            valid = grid < stops[texts, None]
            log_probs = self.lattice.log_chances[self.edges.take(grid, mode="clip")]
            log_masses = np.cumsum(
                np.column_stack([log_mass, log_probs * valid]), axis=1
            )
            rows = np.nonzero(valid)[0]
            step_idx, branches = self._turns(
                texts[rows], grid[valid], log_masses[:, :-1][valid]
            )
            rows, log_mass = rows[step_idx], log_masses[:, -1]

            branch_prob = -np.expm1(
                np.minimum(self.totals[texts] - log_mass, -np.finfo(float).tiny)
            )
            tail_max = (
                log_mass
                + np.log(branch_prob)
                + _gumbel_noise(derive_hashes(~self.seeds[texts], chunk))
            )
            tail_max[grid[:, -1] + 1 >= stops[texts]] = -np.inf
            maxima = tail_max.copy() if chunk else np.full(len(texts), np.inf)
            np.maximum.at(maxima, rows, branches["score"])
            branches["score"] = _truncate_gumbel(
                branches["score"], maxima[rows], upper_bounds[rows]
            )
            queue.push(texts[rows], branches)

            upper_bounds = _truncate_gumbel(tail_max, maxima, upper_bounds)
            active = upper_bounds > queue.least()[texts]
            texts, log_mass, upper_bounds = (
                texts[active],
                log_mass[active],
                upper_bounds[active],
            )

    def _turns(
        self, texts: np.ndarray, steps: np.ndarray, log_mass: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (step indices, branches) for the edges not taken, with untruncated Gumbel scores."""
        lattice = self.lattice
        nodes = self.lattice.sources[self.edges[steps]]
        counts = lattice.first_edge[nodes + 1] - lattice.first_edge[nodes]
        edges = concat_ranges(lattice.first_edge[nodes], counts)
        step_idx = parent_indices(counts)
        alternatives = np.flatnonzero(edges != self.edges[steps[step_idx]])
        edges = edges[alternatives]
        step_idx = step_idx[alternatives]
        texts = texts[step_idx]
        positions = self.positions[steps[step_idx]]

        branches = np.empty(len(edges), _PREFIX_DTYPE)
        branches["parent"], branches["position"], branches["edge"] = (
            self.number,
            positions,
            edges,
        )
        branches["log_mass"] = log_mass[step_idx] + lattice.log_chances[edges]
        seeds = derive_hashes(self.seeds[texts], positions - lattice.bounds[texts])
        branches["score"] = branches["log_mass"] + _gumbel_noise(
            derive_hashes(seeds, lattice.pieces[edges])
        )
        return step_idx, branches


def _gumbel_noise(hashes: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(hash_to_uniform(hashes)))


def _truncate_gumbel(
    scores: np.ndarray, maxima: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Truncate Gumbel scores, mapping those equal to `maxima` exactly to `upper_bounds`."""
    with np.errstate(divide="ignore", invalid="ignore"):
        truncated = -np.logaddexp(
            -upper_bounds, np.log1p(-np.exp(scores - maxima)) - scores
        )
    return np.where(np.isfinite(scores), truncated, -np.inf)


class _SuffixIndex:
    """Index of distinct word suffixes, numbered in order of length.

    Each suffix is stored as its first byte (`letters`) and the id of the remaining suffix (`rests`).
    levels[n] is the id of the first suffix that is n + 1 bytes long.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.whole_words = np.zeros(len(offsets) - 1, np.int64)
        self.levels, keys = [1], [np.zeros(1, np.int64)]
        words = np.arange(len(offsets) - 1)
        positions = offsets[1:] - 1
        while len(words):
            suffixes = pa.array(
                self.whole_words[words] << 8 | data[positions]
            ).dictionary_encode()
            self.whole_words[words] = suffixes.indices.to_numpy() + self.levels[-1]
            keys.append(suffixes.dictionary.to_numpy())
            self.levels.append(self.levels[-1] + len(keys[-1]))
            active = np.flatnonzero(positions > offsets[words])
            words = words[active]
            positions = positions[active] - 1
        self.rests, self.letters = np.divmod(np.concatenate(keys), 256)


def _match_pieces(
    trie: PieceTrie, suffixes: _SuffixIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (nodes, piece ids, remaining suffixes) for prefix matches of length 1, 2, ..."""
    nodes = remainders = np.arange(1, len(suffixes.letters))
    states = np.zeros(len(nodes), np.int64)
    while len(nodes):
        states = trie.moves.ravel()[states << 8 | suffixes.letters[remainders]].astype(
            np.int64
        )
        remainders = suffixes.rests[remainders]
        pieces = trie.pieces[states]
        matched = np.flatnonzero(pieces >= 0)
        yield nodes[matched], pieces[matched], remainders[matched]
        active = np.flatnonzero((states > 0) & (remainders > 0))
        nodes = nodes[active]
        states = states[active]
        remainders = remainders[active]


def _build_edges(
    trie: PieceTrie, suffixes: _SuffixIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lattice edges as (first_edge, pieces, targets).

    Nodes that do not start with a single-character piece get a byte-fallback edge.
    """
    matches = list(_match_pieces(trie, suffixes))
    char_lengths = 1 + sum(
        suffixes.letters >= lead_byte for lead_byte in (0xC0, 0xE0, 0xF0)
    )
    needs_fallback = np.arange(len(suffixes.letters)) > 0
    for length, (nodes, _, _) in enumerate(matches[:4], start=1):
        needs_fallback[nodes[char_lengths[nodes] == length]] = False
    nodes = np.flatnonzero(needs_fallback)
    matches.insert(
        0, (nodes, trie.fallback[suffixes.letters[nodes]], suffixes.rests[nodes])
    )

    sources = np.concatenate([nodes for nodes, _, _ in matches])
    first_edge = lengths_to_offsets(np.bincount(sources, minlength=len(needs_fallback)))
    pieces, targets = np.empty((2, len(sources)), np.int32)
    write_offsets = first_edge[1:].copy()
    for nodes, ids, remainders in matches:
        write_offsets[nodes] = edges = write_offsets[nodes] - 1
        pieces[edges], targets[edges] = ids, remainders
    return first_edge, pieces, targets


def _thresholds(first_edge: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    """Return each node's cumulative edge probabilities, scaled to the range of a 64-bit hash."""
    probs = np.exp(log_probs)
    counts = np.diff(first_edge)
    nodes, offset = np.flatnonzero(counts > 2), 1
    while len(nodes):
        edges = first_edge[nodes] + offset
        probs[edges] += probs[edges - 1]
        offset += 1
        nodes = nodes[counts[nodes] > offset + 1]
    thresholds = (np.minimum(probs, np.nextafter(1, 0)) * 2.0**64).astype(np.uint64)
    thresholds[first_edge[1:] - 1] = np.iinfo(np.uint64).max
    return thresholds

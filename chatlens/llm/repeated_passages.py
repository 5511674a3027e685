"""Cross-document passage deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions can be shifted
forward by the same offset, smaller than the period, onto residues in the set (Burkhardt and
Kärkkäinen, 2003). Anchors are short word n-grams that start only at those positions. Two copies
of a window therefore contain the same anchor at the same relative offset, regardless of where they
occur in their documents. The job has three passes:

1. Hash the anchors and find those that occur more than once.
2. Extend each repeated anchor left and right into the full windows that contain it, and find the
   windows that also occur in a document with a smaller id.
3. Merge those windows into passages and remove them.

Documents are hash-partitioned once into slabs (buckets of a few megabytes), and every pass reuses
that shuffle. A slab queries each of its distinct hashes once, in packed batches routed to the
owning shards, and receives one boolean per hash. This avoids hot keys, even for a passage that
occurs in a third of all documents.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from chatlens.llm.arrays import (
    ROW_BYTES,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
    to_contiguous_array,
)
from chatlens.llm.rows import unwrap_rows, wrap_rows
from chatlens.llm.words import Words
from chatlens.session import estimate_num_partitions

WINDOW_WORDS = 13
SLAB_BYTES = 2 * 2**20

_SLABS_PER_SHARD = 8
_MESSAGE_SCHEMA = "slab long, shard long, entries binary"
_OUTPUT_FIELDS = "n_words long, n_removed long, removed array<struct<first_word: long, n_words: long>>"

# Anchors only generate candidate windows, so a short key with occasional collisions is sufficient.
_ANCHOR_DTYPE = np.dtype([("key", "<u4")])
_WINDOW_DTYPE = np.dtype([("key", "<u8"), ("first_id", "<i8")])


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Remove repeated passages from each row, adding n_words, n_removed and `removed` word spans.

    A word is removed if it is part of `window` consecutive words that also occur in a document with
    a smaller integer id. Windows are taken from the original input and compared by hash, with a
    collision rate of about one in 10**13. Repeats within a document, or across rows with the same
    id, are kept. Null ids sort last. Texts with nothing to remove, including null and empty ones,
    are returned unchanged. Texts are never truncated, and empty input returns no rows.
    Other columns may be null or have any name, but added columns replace those of the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    doc_id = coalesce(col(id_column).cast("long"), lit(np.iinfo(np.int64).max))
    wrapped_df = wrap_rows(docs, text_column, id=doc_id)
    total_bytes = (
        wrapped_df.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[0]
        or 0
    )
    slab_count = estimate_num_partitions(docs.sparkSession, total_bytes, slab_bytes)
    processor = _SlabProcessor(
        window,
        estimate_num_partitions(
            docs.sparkSession, total_bytes, _SLABS_PER_SHARD * slab_bytes
        ),
    )

    def group_by_slab():
        return wrapped_df.withColumn(
            "slab", pmod(xxhash64("id", "text"), slab_count)
        ).groupBy("slab")

    def apply_pass(
        process_slab: Callable, responses_df: DataFrame, schema: StructType | str
    ) -> DataFrame:
        cogrouped = group_by_slab().cogroup(responses_df.groupBy("slab"))
        return cogrouped.applyInArrow(
            lambda slab, responses: process_slab(slab, responses), schema
        )

    anchor_queries_df = group_by_slab().applyInArrow(
        lambda slab: processor.ask_about_anchors(slab), _MESSAGE_SCHEMA
    )
    anchor_responses_df = _resolve_queries(
        anchor_queries_df, _ANCHOR_DTYPE, _occurs_twice
    ).withColumn("about", lit("anchors"))
    window_queries_df = apply_pass(
        processor.ask_about_windows, anchor_responses_df, _MESSAGE_SCHEMA
    )
    window_responses_df = _resolve_queries(
        window_queries_df, _WINDOW_DTYPE, _occurs_earlier
    ).withColumn("about", lit("windows"))
    added_fields = StructType.fromDDL(_OUTPUT_FIELDS)
    schema = StructType(
        [wrapped_df.schema["row"], wrapped_df.schema["text"], *added_fields]
    )
    return unwrap_rows(
        apply_pass(
            processor.cut, anchor_responses_df.union(window_responses_df), schema
        ),
        text_column,
        added_fields.names,
    )


def difference_cover(period: int) -> list[int]:
    """Greedily build a small set of residues whose pairwise differences cover every residue."""
    cover, uncovered = [0], set(range(1, period))

    def compute_differences(residue: int) -> set[int]:
        return {
            sign * (residue - other) % period for other in cover for sign in (1, -1)
        }

    while uncovered:
        best_residue = max(
            range(period),
            key=lambda residue: len(compute_differences(residue) & uncovered),
        )
        uncovered -= compute_differences(best_residue)
        cover.append(best_residue)
    return sorted(cover)


class _HashQueries:
    """The distinct hashes queried by one slab, in an order that is reproducible across passes.

    `places` holds word indices sorted by hash, and `entry` maps each of them to its query index.
    """

    def __init__(
        self, positions: np.ndarray, routing_hashes: np.ndarray, keys: np.ndarray
    ):
        order = np.argsort(routing_hashes)
        self.places = positions[order]
        routing_hashes = routing_hashes[order]
        keys = keys[order]
        is_first = run_starts(routing_hashes, keys)
        self.firsts = np.flatnonzero(is_first)
        self.entry = np.cumsum(is_first) - 1
        self.routes = routing_hashes[is_first]
        self.keys = keys[is_first]

    def messages(
        self, entries: np.ndarray, slab_id: pa.Scalar, shard_count: int
    ) -> pa.Table:
        shard_ids = ((self.routes >> np.uint64(33)).view(np.int64) * shard_count) >> 31
        starts = np.flatnonzero(run_starts(shard_ids))
        payloads = to_binary_array(entries, np.append(starts, len(entries)))
        slab_ids = pa.repeat(slab_id, len(starts))
        return pa.table(
            {"slab": slab_ids, "shard": shard_ids[starts], "entries": payloads}
        )


@dataclass(frozen=True)
class _SlabProcessor:
    """Per-slab logic for each deduplication pass."""

    window: int
    shard_count: int

    @property
    def period(self) -> int:
        """The cover period. Larger values give fewer but shorter anchors, which match by chance."""
        return (self.window + 1) // 2

    def ask_about_anchors(self, slab: pa.Table) -> pa.Table:
        anchors = self._anchors(Words(slab["text"]))
        return anchors.messages(
            anchors.keys.view(_ANCHOR_DTYPE), slab["slab"][0], self.shard_count
        )

    def ask_about_windows(self, slab: pa.Table, responses: pa.Table) -> pa.Table:
        words = Words(slab["text"])
        windows = self._windows(words, responses)
        doc_ids = slab["id"].to_numpy()[words.texts[windows.places]]
        entries = np.empty(len(windows.keys), _WINDOW_DTYPE)
        entries["key"], entries["first_id"] = windows.keys, np.minimum.reduceat(
            doc_ids, windows.firsts
        )
        return windows.messages(entries, slab["slab"][0], self.shard_count)

    def cut(self, slab: pa.Table, responses: pa.Table) -> pa.Table:
        words = Words(slab["text"])
        windows = self._windows(words, responses)
        doc_ids = slab["id"].to_numpy()[words.texts[windows.places]]
        is_local_duplicate = (
            np.minimum.reduceat(doc_ids, windows.firsts)[windows.entry] < doc_ids
        )
        duplicate_starts = windows.places[
            is_local_duplicate | _unpack_responses(responses, "windows")[windows.entry]
        ]
        is_removed = _coverage_mask(
            duplicate_starts, duplicate_starts + self.window, len(words)
        )

        first_words = np.flatnonzero(
            is_removed & (run_starts(is_removed) | (words.places == 0))
        )
        last_words = np.flatnonzero(
            is_removed & (run_starts(is_removed[::-1])[::-1] | (words.remaining == 1))
        )
        spans = pa.StructArray.from_arrays(
            [words.places[first_words], last_words - first_words + 1],
            ["first_word", "n_words"],
        )
        deduplicated_texts = _remove_spans(words, first_words, last_words)
        columns = {
            "row": slab["row"],
            "text": pc.if_else(
                to_contiguous_array(slab["text"]).is_valid(), deduplicated_texts, None
            ),
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(is_removed)[words.offsets]),
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(first_words, words.offsets), spans
            ),
        }
        return pa.table(columns)

    def _anchors(self, words: Words) -> _HashQueries:
        anchor_size = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        positions = np.flatnonzero(
            in_cover[words.places % self.period] & (words.remaining >= anchor_size)
        )
        hashes = words.window_hashes(positions, anchor_size)
        return _HashQueries(positions, hashes, hashes.astype("<u4"))

    def _windows(self, words: Words, responses: pa.Table) -> _HashQueries:
        """Build queries for the windows containing an anchor repeated within or across slabs."""
        anchors = self._anchors(words)
        is_repeated = _unpack_responses(responses, "anchors") | (
            np.bincount(anchors.entry) > 1
        )
        anchor_starts = anchors.places[is_repeated[anchors.entry]]
        lookback = np.minimum(words.places[anchor_starts], self.period - 1)
        is_candidate = _coverage_mask(
            anchor_starts - lookback, anchor_starts + 1, len(words)
        )
        positions = np.flatnonzero(is_candidate & (words.remaining >= self.window))
        routing_hashes, keys = (
            words.window_hashes(positions, self.window, seed) for seed in (0, 1)
        )
        return _HashQueries(positions, routing_hashes, keys)


def _resolve_queries(
    queries_df: DataFrame,
    entry_dtype: np.dtype,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Evaluate `predicate` per shard and replace each message entry with its boolean result."""

    def resolve_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(shard["entries"])
        entries = data.view(entry_dtype)
        order = np.argsort(entries["key"])
        entries = entries[order]
        results = np.empty(len(entries), bool)
        results[order] = predicate(entries, run_starts(entries["key"]))
        payloads = to_binary_array(results, offsets // entry_dtype.itemsize)
        return pa.table(
            {"slab": shard["slab"], "shard": shard["shard"], "entries": payloads}
        )

    return queries_df.groupBy("shard").applyInArrow(resolve_shard, _MESSAGE_SCHEMA)


def _occurs_twice(entries: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    return ~(is_first & np.append(is_first[1:], True))


def _occurs_earlier(entries: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    min_doc_ids = np.minimum.reduceat(entries["first_id"], np.flatnonzero(is_first))
    return min_doc_ids[np.cumsum(is_first) - 1] < entries["first_id"]


def _unpack_responses(responses: pa.Table, query_type: str) -> np.ndarray:
    """Return the boolean responses for one query type, in query order."""
    matching_responses = responses.filter(pc.equal(responses["about"], query_type))
    return flatten_bytes(
        matching_responses["entries"].take(pc.sort_indices(matching_responses["shard"]))
    )[0].view(bool)


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any [start, stop) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _remove_spans(
    words: Words, first_words: np.ndarray, last_words: np.ndarray
) -> pa.Array:
    """Remove each word span and one trailing space from the texts, keeping trailing line breaks."""
    ends = words.ends[last_words]
    ends = ends + (words.data[ends] == 0x20)
    boundaries = np.column_stack([words.starts[first_words], ends]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[words.bounds[1:] - 1] = False
    lengths = np.add.reduceat(keep_mask, words.bounds[:-1], dtype=np.int32)
    return to_binary_array(words.data[keep_mask], lengths_to_offsets(lengths)).view(
        pa.string()
    )

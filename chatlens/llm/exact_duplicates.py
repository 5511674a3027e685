"""Exact deduplication using Grace hashing.

Records are partitioned into buckets by content hash. A bucket that fits in memory is deduplicated
with an open-addressing hash table that compares full contents, so hash collisions cannot merge
different texts. A bucket that does not fit is spilled to the shared directory and repartitioned
with a different hash seed, until every bucket fits.

Duplicates within an input partition or an oversized bucket are pre-aggregated into a single record
with a count. This avoids skew when one text makes up much of the corpus.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from chatlens.llm.arrays import ROW_BYTES, to_binary_array, flatten_bytes, split_batches
from chatlens.llm.rows import unwrap_rows, wrap_rows
from chatlens.llm.words import is_white_space
from chatlens.session import estimate_num_partitions
from chatlens.sources.scratch import Materializer, checkpointed, working_tables

BUCKET_BYTES = 32 * 2**20

# Record state after one level: the final leader (representative) of its group, a provisional
# leader spilled to the next level, or a duplicate of the record referenced by `leader`.
_SETTLED, _SPILLED, _COPY = range(3)


def exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignore_spacing: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return every row without its text column, adding keep_id, group_size and kept.

    In each group of identical texts, only the row with the smallest id is marked as kept. Null ids
    sort last and ties are broken arbitrarily. Null text is treated as empty. With `ignore_spacing`,
    each run of whitespace counts as one space. `bucket_bytes` limits the text a task buffers,
    although it can always buffer two texts of any length. Empty input returns no rows. Other columns
    may be null or have any name, but those that share a name with an added column are overwritten.
    """
    deduplicator = _GraceHashDeduplicator(ignore_spacing, bucket_bytes, traced=True)
    with working_tables(docs_df.sparkSession, "spill") as store:
        initial_df, spill_bytes = _spill(
            deduplicator.collapse(_prepare_records(docs_df, id_column, text_column), 0),
            store,
        )
        result_df = None
        for level_df in reversed(
            [initial_df, *deduplicator.levels(initial_df, spill_bytes, store)]
        ):
            result_df = checkpointed(_merge_level_results(level_df, result_df))
    return unwrap_rows(result_df, text_column, ["keep_id", "group_size", "kept"])


def drop_exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignore_spacing: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the rows that exact_duplicates marks as kept, with all columns unchanged."""
    deduplicator = _GraceHashDeduplicator(ignore_spacing, bucket_bytes, traced=False)
    initial_df = deduplicator.collapse(
        _prepare_records(docs_df, id_column, text_column), 0
    )
    result_df, *deeper_dfs = deduplicator.levels(initial_df, 0, checkpointed)
    for level_df in deeper_dfs:
        result_df = result_df.unionByName(level_df)
    return unwrap_rows(result_df.filter(col("state") == _SETTLED), text_column)


def find_first_occurrences(
    contents: list[bytes], hashes: list[int], order: Iterable[int]
) -> np.ndarray:
    """Return the index of each value's first occurrence when `contents` is scanned in `order`.

    Uses an open-addressing hash table with linear probing and a load factor of at most 0.5.
    """
    slots = [-1] * (2 * len(contents) + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index in order:
        slot = hashes[index] % len(slots)
        while slots[slot] >= 0 and contents[slots[slot]] != contents[index]:
            slot = (slot + 1) % len(slots)
        if slots[slot] < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


@dataclass(frozen=True)
class _GraceHashDeduplicator:
    """Deduplicate records by recursive hash partitioning.

    If `traced`, duplicates are retained with a reference to their leader, and texts are dropped early.
    """

    ignore_spacing: bool
    bucket_bytes: int
    traced: bool

    def levels(
        self, records_df: DataFrame, spill_bytes: int, store: Materializer
    ) -> Iterator[DataFrame]:
        """Repartition and deduplicate spilled records, yielding each level until nothing spills.

        `spill_bytes` is the approximate size of the spilled input records.
        """
        for depth in itertools.count(1):
            num_buckets = estimate_num_partitions(
                records_df.sparkSession, 2 * spill_bytes, self.bucket_bytes
            )
            spilled_df = records_df.filter(col("state") == _SPILLED).repartition(
                num_buckets, "route"
            )
            records_df, spill_bytes = _spill(self.collapse(spilled_df, depth), store)
            yield records_df
            if not spill_bytes:
                return

    def collapse(self, records_df: DataFrame, depth: int) -> DataFrame:
        """Merge duplicates within each partition. At depth >= 1, each partition is a complete bucket."""

        def deduplicate_partition(batches):
            buffer = []
            buffered_bytes = 0
            is_final = depth > 0
            for batch in split_batches(
                batches, "text", max(self.bucket_bytes // 32, 1)
            ):
                if buffered_bytes > self.bucket_bytes and len(buffer) > 1:
                    yield from self._merge_copies(buffer, depth, _SPILLED)
                    buffer, buffered_bytes, is_final = [], 0, False
                buffer.append(batch)
                buffered_bytes += batch["text"].nbytes + ROW_BYTES * len(batch)
            if buffer:
                yield from self._merge_copies(
                    buffer, depth, _SETTLED if is_final else _SPILLED
                )

        return records_df.mapInArrow(deduplicate_partition, records_df.schema)

    def _merge_copies(
        self, batches: list[pa.RecordBatch], depth: int, leader_state: int
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        leader_idx, hashes = self._leaders(table, seed=depth)
        states = np.where(
            leader_idx == np.arange(len(table)), leader_state, _COPY
        ).astype(np.int32)
        updates = {
            "leader": table["node"].take(leader_idx),
            "copies": pa.array(
                np.bincount(leader_idx, table["copies"], len(table)).astype(np.int64)
            ),
            "route": pa.array(hashes.view(np.int64)),
            "state": pa.array(states),
        }
        merged = pa.table(
            {name: updates.get(name, table[name]) for name in table.column_names}
        )
        for batch in merged.to_batches():
            if self.traced:
                texts = pc.if_else(
                    pc.equal(batch["state"], _SPILLED), batch["text"], ""
                )
                yield batch.set_column(batch.column_names.index("text"), "text", texts)
            else:
                yield batch.filter(pc.not_equal(batch["state"], _COPY))

    def _leaders(self, table: pa.Table, seed: int) -> tuple[np.ndarray, np.ndarray]:
        contents = [
            content
            for texts in table["text"].chunks
            for content in self._contents(texts)
        ]
        hashes = [xxhash.xxh3_64_intdigest(content, seed) for content in contents]
        leader_idx = find_first_occurrences(
            contents, hashes, pc.sort_indices(table["id"]).to_pylist()
        )
        return leader_idx, np.array(hashes, np.uint64)

    def _contents(self, texts: pa.Array) -> list[bytes]:
        # Append a "." separator so that whitespace runs cannot span adjacent texts.
        data, offsets = flatten_bytes(texts, after=b".")
        if self.ignore_spacing:
            whitespace_mask = is_white_space(data)
            redundant_idx = np.flatnonzero(whitespace_mask[1:] & whitespace_mask[:-1])
            data = data.copy()
            data[whitespace_mask & (data != 0x20)] = 0x20
            data = np.delete(data, redundant_idx)
            offsets = offsets - np.searchsorted(redundant_idx, offsets)
        return to_binary_array(data, offsets).to_pylist()


def _prepare_records(docs_df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return wrap_rows(
        docs_df,
        text_column,
        id=col(id_column),
        node=monotonically_increasing_id(),
        leader=lit(0).cast("long"),
        copies=lit(1).cast("long"),
        route=lit(0).cast("long"),
        state=lit(_SPILLED),
    )


def _spill(records_df: DataFrame, store: Materializer) -> tuple[DataFrame, int]:
    """Write one level to the shared directory and return it with the byte size of its spilled records."""
    record_bytes = zeroifnull(octet_length("text")) + ROW_BYTES
    observation = Observation()
    spill_bytes = F.sum(when(col("state") == _SPILLED, record_bytes)).alias("bytes")
    return (
        store(records_df.observe(observation, spill_bytes)),
        observation.get["bytes"] or 0,
    )


def _merge_level_results(level_df: DataFrame, deeper_df: DataFrame | None) -> DataFrame:
    """Union this level's final leaders and duplicates with the results from deeper levels.

    Duplicates inherit keep_id and group_size from their leader.
    """
    resolved_df = level_df.filter(col("state") == _SETTLED).select(
        "row",
        "node",
        col("id").alias("keep_id"),
        col("copies").alias("group_size"),
        lit(True).alias("kept"),
    )
    if deeper_df is not None:
        resolved_df = resolved_df.unionByName(deeper_df)
    leaders_df = resolved_df.select(
        col("node").alias("leader"), "keep_id", "group_size"
    )
    duplicates_df = level_df.filter(col("state") == _COPY).select(
        "row", "node", "leader"
    )
    matched_df = (
        duplicates_df.join(leaders_df, "leader")
        .drop("leader")
        .withColumn("kept", lit(False))
    )
    return resolved_df.unionByName(matched_df)

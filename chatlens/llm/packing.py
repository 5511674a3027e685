"""Pack documents into training sequences using best-fit bin packing on a length histogram.

Best-fit-decreasing treats pieces of equal length as interchangeable, and likewise sequences with
equal free space. It can therefore run on counts (Krell et al., "Efficient Sequence Packing", 2021),
in time and space that depend only on the capacity. The plan maps each length and rank to a slot,
and pieces are assigned to slots by joining on their length and their rank within that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from chatlens.llm.arrays import ID_TYPE
from chatlens.sources.scratch import materialize
from chatlens.sources.small import create_small_df

CAPACITY = 2048
_PIECES_PER_BUCKET = 256


class SlotRange(NamedTuple):
    """Slots for the pieces of a given length with first_rank <= rank < stop_rank.

    The pieces fill consecutive sequences starting at first_sequence. Each sequence receives
    per_sequence pieces, starting at first_offset.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(encoded: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split (doc_id, ids) rows into (doc_id, piece, start, length, ids) rows.

    Only documents longer than the capacity are split, into full-length pieces plus a remainder.
    Documents with no token ids produce no rows.
    """
    id_bytes = ID_TYPE.itemsize
    last_piece = floor((octet_length("ids") - 1) / (id_bytes * capacity)).cast("int")
    pieces = encoded.filter(octet_length("ids") > 0).select(
        "doc_id", explode(sequence(lit(0), last_piece)).alias("piece"), "ids"
    )
    start = col("piece") * capacity
    ids = substring("ids", start * id_bytes + 1, id_bytes * capacity)
    return pieces.select(
        "doc_id",
        "piece",
        start.cast("long").alias("start"),
        (octet_length(ids) / id_bytes).cast("long").alias("length"),
        ids.alias("ids"),
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_bucket: int = _PIECES_PER_BUCKET,
) -> DataFrame:
    """Add sequence_id and offset to rows that have doc_id, piece and length columns.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row gets its own slot
    regardless of its id, including duplicates, and other columns are preserved. The result does not
    depend on input partitioning. Empty input returns no rows, and a length that is null or outside
    [1, capacity] raises ValueError. Ties between equally full sequences go to the lowest id.
    Existing sequence_id and offset columns are replaced.
    """
    piece_hash = xxhash64("doc_id", "piece").alias("spread")
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), col("length").cast("long"), piece_hash
    )
    rows = materialize(rows, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan = create_small_df(pieces.sparkSession, plan_slots(histogram, capacity), schema)
    rank = col("rank")
    assigned = (
        _with_rank(rows, histogram, pieces_per_bucket)
        .join(broadcast(plan), "length")
        .filter((rank >= col("first_rank")) & (rank < col("stop_rank")))
    )
    sequence_id = col("first_sequence") + expr("(rank - first_rank) div per_sequence")
    relative_offset = (rank - col("first_rank")) % col("per_sequence") * col("length")
    offset = col("first_offset") + relative_offset
    return assigned.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence_id, with its concatenated ids and its pieces' doc_ids and offsets."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Run best-fit-decreasing on a histogram of piece lengths and yield the slot assignments.

    Each length adds at most two runs of equally full sequences, and a sequence holds fewer than
    sqrt(2 * capacity) distinct lengths, so the plan size is bounded regardless of the counts.
    """
    # Runs of consecutive sequences with equal free space: (free space, first sequence id, count).
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_id, available = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(free_space // length, count - rank)
            used = min(available, (count - rank) // per_sequence)
            yield SlotRange(
                length,
                rank,
                rank + used * per_sequence,
                first_id,
                per_sequence,
                capacity - free_space,
            )
            rank += used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_id, used))
            if used < available:
                insort(runs, (free_space, first_id + used, available - used))


def _with_rank(
    df: DataFrame, histogram: Mapping[int, int], pieces_per_bucket: int
) -> DataFrame:
    """Add each row's zero-based `rank` among rows of the same length.

    To avoid skew, frequent lengths such as the capacity itself are split into hash buckets (`cell`)
    that are ranked separately.
    """
    bucket_counts = [
        (length, -(-count // pieces_per_bucket)) for length, count in histogram.items()
    ]
    bucket_counts = create_small_df(
        df.sparkSession, bucket_counts, "length long, cells long"
    )
    bucketed = df.join(broadcast(bucket_counts), "length").withColumn(
        "cell", pmod("spread", "cells")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "cell").count().withColumn("before", rank_offset)
    )
    bucket_window = Window.partitionBy("length", "cell").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered = bucketed.withColumn("number", row_number().over(bucket_window) - 1)
    ranked = numbered.join(bucket_offsets, ["length", "cell"])
    return ranked.select("row", "length", (col("before") + col("number")).alias("rank"))

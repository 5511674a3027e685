import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.llm.packing import assemble_sequences, split_into_pieces, pack, plan_slots
from chatlens.llm.queries import packing_layout
from chatlens.sources.small import create_small_df
from tests import brute_force as brute
from tests.comparing import assert_rows
from tests.llm import corpus


def best_fit_loads(lengths, capacity):
    """Return sorted token counts per sequence from naive best-fit-decreasing packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def get_sequence_loads(placements):
    """Return sorted loads from (sequence, offset, length) rows, asserting no gaps or overlaps."""
    loads = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_naive_best_fit_decreasing(histogram):
    placements = [
        (
            slots.first_sequence + sequence,
            slots.first_offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(histogram, 24)
        for rank in range(slots.stop_rank - slots.first_rank)
        for sequence, slot_index in [divmod(rank, slots.per_sequence)]
    ]
    assert Counter(length for _, _, length in placements) == histogram
    assert get_sequence_loads(placements) == best_fit_loads(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 2049)}
    assert len(list(plan_slots(histogram, 2048))) < 20_000


def test_packs_every_piece_of_every_document(spark, corpus_dir, encode):
    expected = [
        (
            row["doc_id"],
            start // 2048,
            start,
            len(piece),
            zlib.crc32(corpus.as_binary(piece)),
        )
        for row in brute.table(corpus_dir, "documents")
        for ids in [encode(row["text"]) + [0]]
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    packed_df = packing_layout(spark, corpus_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    loads = get_sequence_loads(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert loads == best_fit_loads([piece[3] for piece in expected], 2048)


def test_skewed_lengths_pack_deterministically_and_preserve_tokens(spark):
    sizes = [3] * 200 + [8, 9, 16, 17, 0, 1, 5] * 6
    rows = [
        (doc_id, corpus.as_binary([doc_id] * size)) for doc_id, size in enumerate(sizes)
    ]
    pieces_df = split_into_pieces(
        create_small_df(spark, rows + [(0, None)], "doc_id long, ids binary"), 8
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "0 AS rank", "0 AS row", "0 AS offset"), 8, 30
    )
    assert packed_df.columns == [
        *pieces_df.columns,
        "rank",
        "row",
        "sequence_id",
        "offset",
    ]
    assert_rows(
        pack(pieces_df.repartition(5), 8, 30), packed_df.drop("rank", "row").collect()
    )

    token_counts = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        ids = corpus.ids_of(sequence.ids)
        assert (
            len(ids) <= 8
            and [ids[offset] for offset in sequence.offsets] == sequence.doc_ids
        )
        token_counts.update(ids)
    assert token_counts == Counter(dict(enumerate(sizes)))
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack(pieces_df, 4)

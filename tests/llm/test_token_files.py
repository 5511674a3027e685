import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.llm import stream_vbyte
from chatlens.llm.queries import token_file_round_trip
from chatlens.llm.token_files import read_token_files, write_token_files
from chatlens.sources.small import create_small_df
from tests import brute_force as brute
from tests.comparing import assert_rows
from tests.llm import corpus

BOUNDARY_IDS = [2**bits + delta for bits in (8, 16, 24) for delta in (-1, 0)]


def create_encoded_df(spark, docs):
    rows = [
        (doc_id, None if ids is None else corpus.as_binary(ids)) for doc_id, ids in docs
    ]
    return create_small_df(spark, rows, "doc_id long, ids binary")


def test_stream_vbyte_encodes_single_group():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**32 - 1) | st.sampled_from(BOUNDARY_IDS)))
def test_stream_vbyte_round_trips_uint32_values(values):
    decoded = stream_vbyte.decode(*stream_vbyte.encode(np.array(values, np.uint32)))
    assert decoded.tolist() == values + [0] * (-len(values) % 4)


def test_documents_round_trip_in_doc_id_order(spark, corpus_dir, encode):
    stored_df = token_file_round_trip(spark, corpus_dir)
    docs = [
        (r["doc_id"], encode(r["text"]) + [1])
        for r in brute.table(corpus_dir, "documents")
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(corpus.as_binary(ids))) for doc_id, ids in docs
    ]
    assert_rows(stored_df.drop("start"), expected)

    rows = sorted(
        stored_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id, row.start)
    )
    assert [row.start for row in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[
        :-1
    ].tolist()


def test_mixed_width_ids_and_empty_documents_round_trip(spark, tmp_path):
    rare_ids = list(range(70_000))
    frequent_ids = [4_000_000] * 100_000
    docs = [(2, frequent_ids), (1, rare_ids), (3, []), (4, None), (None, [5])]
    write_token_files(
        create_encoded_df(spark, docs).selectExpr("*", "0 AS checksum"), str(tmp_path)
    )
    starts = [70_000, 0, 170_000, 170_000, 170_000]
    expected = [
        (doc_id, start, len(ids or []), corpus.as_binary(ids or []))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert_rows(read_token_files(spark, str(tmp_path)), expected)


def test_large_frequent_id_takes_one_byte_and_truncation_is_detected(spark, tmp_path):
    encoded_df = create_encoded_df(spark, [(1, [70_000] * 4000)])
    (file_info,) = write_token_files(encoded_df, str(tmp_path)).collect()
    path = tmp_path / file_info.file
    assert (
        file_info.n_bytes
        == path.stat().st_size
        == (8 + 4 + 4) + (16 + 13) + 1000 + 4000
    )
    with pytest.raises(FileExistsError):
        write_token_files(encoded_df, str(tmp_path))

    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(Exception, match="is cut short"):
        read_token_files(spark, str(tmp_path)).collect()

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.llm.arrays import splitmix64
from chatlens.llm.queries import PIECE_MODEL, sampled_segmentations
from chatlens.llm.sentence_pieces import (
    SegmentationSampler,
    decode_pieces,
    sample_segmentations,
)
from chatlens.sources.small import create_small_df
from tests import brute_force as brute
from tests.comparing import assert_rows
from tests.llm import corpus

SMOOTHING = 0.15


@pytest.fixture(scope="module")
def sampler(tokenizer_dir):
    return SegmentationSampler(Path(tokenizer_dir, PIECE_MODEL).read_bytes(), SMOOTHING)


def draw_samples(sampler, texts, k, seeds=None):
    """Return a list of (ids, log_probability, log_inclusion) samples for each text."""
    seeds = splitmix64(np.arange(len(texts)) if seeds is None else np.array(seeds))
    samples_by_text = [[] for _ in texts]
    for text_indices, columns in sampler.sample(pa.array(texts, pa.string()), seeds, k):
        ids = [tuple(corpus.ids_of(value)) for value in columns["ids"].to_pylist()]
        samples = zip(ids, columns["log_probability"], columns["log_inclusion"])
        for text_index, sample in zip(text_indices, samples):
            samples_by_text[text_index].append(sample)
    return samples_by_text


def all_segmentations(sampler, text):
    """Map every possible segmentation of the text to its probability."""
    processor = sampler.model.processor
    scores = sampler.model.log_probabilities()

    def enumerate_paths(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:end])) != processor.unk_id():
                yield from ((piece_id, *tail) for tail in enumerate_paths(suffix[end:]))

    paths = list(enumerate_paths(processor.normalize(text)))
    weights = np.exp([SMOOTHING * scores[list(path)].sum() for path in paths])
    return dict(zip(paths, weights / weights.sum()))


def test_returns_all_segmentations_when_k_exceeds_their_count(sampler):
    expected = all_segmentations(sampler, "to  be")
    (samples,) = draw_samples(sampler, ["to  be"], len(expected) + 2)
    assert len(samples) == len(expected)
    assert {ids: math.exp(log_p) for ids, log_p, _ in samples} == pytest.approx(
        expected
    )
    assert {log_inclusion for _, _, log_inclusion in samples} == {0}


@pytest.mark.parametrize("text", ["the cat", "to " + "1" * 70 + " be"])
def test_distribution_matches_sampling_without_replacement(sampler, text):
    probabilities = all_segmentations(sampler, text)
    num_trials = 40_000
    trials = draw_samples(sampler, [text] * num_trials, 3)
    first_counts, second_counts = (
        Counter(samples[rank][0] for samples in trials) for rank in (0, 1)
    )
    total_odds = sum(p / (1 - p) for p in probabilities.values())
    for ids, p in probabilities.items():
        assert first_counts[ids] / num_trials == pytest.approx(p, abs=0.007)
        assert second_counts[ids] / num_trials == pytest.approx(
            p * (total_odds - p / (1 - p)), abs=0.007
        )

    weighted_lengths = [
        len(ids) * math.exp(p - q) for samples in trials for ids, p, q in samples
    ]
    mean_length = sum(len(ids) * p for ids, p in probabilities.items())
    assert sum(weighted_lengths) / num_trials == pytest.approx(mean_length, rel=0.015)


def test_finds_alternatives_after_long_unambiguous_prefix(sampler):
    (samples,) = draw_samples(sampler, ["1" * 500 + " in"], 9)
    assert len({ids for ids, _, _ in samples}) == len(samples) == 4


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab \né▁😀"), min_size=1, max_size=5))
def test_samples_round_trip_and_are_independent_of_batching(sampler, texts):
    batch_samples = draw_samples(sampler, texts, 3)
    assert (
        draw_samples(sampler, texts[-1:], 3, seeds=[len(texts) - 1])
        == batch_samples[-1:]
    )
    for text, samples in zip(texts, batch_samples):
        paths = [list(ids) for ids, _, _ in samples]
        assert len(set(map(tuple, paths))) == len(paths) > 0
        decoded = sampler.model.decode(
            pa.array(map(corpus.as_binary, paths), pa.binary())
        )
        assert set(decoded.to_pylist()) == {text.encode()}
        assert {sampler.model.processor.decode(path) or "" for path in paths} == {text}


def test_every_document_round_trips(spark, corpus_dir):
    rows = sampled_segmentations(spark, corpus_dir).drop("ids").collect()
    assert all(
        row.round_trip and row.log_probability <= 0 >= row.log_inclusion for row in rows
    )
    assert sum(row.sample == 0 for row in rows) == len(
        brute.table(corpus_dir, "documents")
    )


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, tokenizer_dir):
    text = "the quick brown foxes are jumping over altogether sleepy hounds"
    docs_df = corpus.create_documents_df(
        spark, [(1, text), (1, text), (2, text), (None, text)]
    )

    def sample(df, seed):
        df = corpus.with_conflicting_columns(df)
        samples_df = sample_segmentations(
            df, f"{tokenizer_dir}/{PIECE_MODEL}", 2, 0.05, seed
        )
        return samples_df.select("doc_id", "sample", "ids", "row")

    baseline = sample(docs_df.coalesce(1), 0).collect()
    assert (len(baseline), len({row.ids for row in baseline})) == (8, 6)
    assert_rows(sample(docs_df.repartition(3), 0), baseline)
    assert not {row.ids for row in baseline} & {
        row.ids for row in sample(docs_df, 1).collect()
    }


def test_decoding_matches_sentencepiece(spark, sampler, tokenizer_dir):
    processor = sampler.model.processor
    id_lists = [
        processor.encode(" two  spaces\n😀", add_bos=True, add_eos=True),
        [],
        [3 + 0xC3, 300],
    ]
    rows = [[corpus.as_binary(ids)] for ids in id_lists] + [[None]]
    encoded_df = create_small_df(spark, rows, "ids binary")
    decoded_df = decode_pieces(encoded_df, f"{tokenizer_dir}/{PIECE_MODEL}")
    texts = [processor.decode(ids) or "" for ids in id_lists] + [None]
    assert_rows(decoded_df, [(*row, text) for row, text in zip(rows, texts)])

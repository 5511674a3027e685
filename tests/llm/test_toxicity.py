"""Toxicity tests on synthetic texts, with harmless placeholders for insults and target groups."""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatlens.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit,
    terms_to_rows,
    build_row_lookup,
)
from chatlens.llm.queries import toxicity_scores
from chatlens.llm.toxicity import (
    NUM_HASH_BUCKETS,
    hash_terms,
    score_toxicity,
    train_toxicity_model,
)
from chatlens.sources.small import create_small_df
from tests import brute_force as brute
from tests.comparing import assert_rows
from tests.llm import corpus


def test_linear_time_formula_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(5, 3))
    model = FactorizationMachine(np.arange(5), np.array(0.3), weights, factors)
    pairwise_sum = sum(factors[i] @ factors[j] for i, j in [(0, 2), (0, 4), (2, 4)])
    logits = np.array(
        [0.3 + weights[[0, 2, 4]].sum() + pairwise_sum / 3, 0.3, 0.3 + weights[1]]
    )
    scores = model.probabilities(np.array([0, 2, 4, 1]), np.array([0, 3, 3, 4]))
    assert scores == pytest.approx(1 / (1 + np.exp(-logits)))


def test_factors_learn_interactions_that_linear_weights_cannot():
    """No single word is predictive: the label depends on the remark and subject together."""
    rng = random.Random(0)
    remarks = ["soggy stale", "cheap plain"]
    subjects = ["elves gnomes", "bread soup"]
    category_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(2500)]
    texts = [
        f"{rng.choice(remarks[a].split())} {corpus.random_text(rng, 4)} {rng.choice(subjects[b].split())}"
        for a, b in category_pairs
    ]
    labels = np.array([int(a == b) for a, b in category_pairs])

    def evaluate_accuracy(config):
        model = fit(*hash_terms(pa.array(texts[:2000])), labels[:2000], config)
        held_out_terms = hash_terms(pa.array(texts[2000:]))
        rows = terms_to_rows(
            build_row_lookup(model.terms, NUM_HASH_BUCKETS), *held_out_terms
        )
        return np.mean((model.probabilities(*rows) > 0.5) == labels[2000:])

    assert evaluate_accuracy(TrainingConfig()) > 0.97
    assert evaluate_accuracy(TrainingConfig(factor_step=0)) < 0.6


def test_held_out_auc_recall_and_false_positive_rate(spark, large_data_dir):
    labels_df = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, large_data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert brute.area_under_curve([(row.toxic, row.score) for row in rows]) > 0.97
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus_dir, tmp_path):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    shutil.copytree(odd_corpus_dir, tmp_path / "data")
    labels = brute.table(odd_corpus_dir, "labels")
    modified_labels = [
        row | {"toxic": 1} if is_held_out(row["doc_id"]) else row for row in labels
    ]
    pq.write_table(
        pa.Table.from_pylist(modified_labels), tmp_path / "data/labels.parquet"
    )

    rows = toxicity_scores(spark, odd_corpus_dir).collect()
    assert len(rows) == len(corpus.edge_case_documents())
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert_rows(toxicity_scores(spark, f"{tmp_path}/data"), rows)


def test_scores_end_of_long_text_and_preserves_other_columns(spark):
    rng = random.Random(1)
    rows = [
        (n, corpus.random_text(rng, 20) + " Soggy, stale!" * (n % 5 == 0))
        for n in range(900)
    ]
    labels_df = create_small_df(
        spark, [(n, int(n % 5 == 0)) for n in range(900)], "doc_id int, toxic int"
    )
    model = train_toxicity_model(
        corpus.create_documents_df(spark, rows), labels_df, sample_rows=400
    )

    long_text = rows[1][1] * 3000
    docs_df = corpus.create_documents_df(
        spark, [(1, long_text), (2, long_text + " soggy STALE"), (3, None), (3, "")]
    )
    scored_df = score_toxicity(corpus.with_conflicting_columns(docs_df), model)
    expected = [(1, 0, "mine"), (2, 1, "mine"), (3, 0, "mine"), (3, 0, "mine")]
    assert_rows(scored_df.select("doc_id", "predicted", "row"), expected)


def test_empty_training_set_flags_no_documents(spark, empty_corpus_dir):
    assert_rows(toxicity_scores(spark, empty_corpus_dir), [])
    docs_df = corpus.create_documents_df(spark, [(1, "some text")])
    model = train_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "1 AS toxic"), sample_terms=1
    )
    assert_rows(score_toxicity(docs_df, model), [(1, 0.5, 0)])

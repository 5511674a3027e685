import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chatlens.llm.arrays import splitmix64, lengths_to_offsets
from chatlens.llm.dart_minhash import dart_signatures
from chatlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from chatlens.llm.queries import near_duplicate_classes
from chatlens.llm.shingles import link_similar
from tests import brute_force as brute
from tests.comparing import assert_rows
from tests.llm import corpus


def expected_classes(rows):
    """Return (doc_id, class_id, class_size, kept) rows from a brute-force pairwise comparison."""
    shingles = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in (corpus.words(text) for _, text in rows)
    ]
    weights = [counts.total() for counts in shingles]
    labels = np.arange(len(rows))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if 5 * min(weights[a], weights[b]) >= 4 * max(weights[a], weights[b]):
            common = shingles[a].keys() & shingles[b].keys()
            overlap = sum(
                min(shingles[a][shingle], shingles[b][shingle]) for shingle in common
            )
            if 5 * overlap >= 4 * (weights[a] + weights[b] - overlap):
                labels[labels == labels[b]] = labels[a]
    expected = []
    for label in set(labels):
        ids = [rows[i][0] for i in np.flatnonzero(labels == label)]
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected += [(doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)]
    return expected


@pytest.mark.parametrize("scale", [0.01, 1, 300])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    a, b = rng.exponential(scale, (2, 40))
    b[:10] *= 5
    elements = splitmix64(np.concatenate([np.arange(40), np.arange(30)]))
    signatures = dart_signatures(
        elements, np.concatenate([a, b[:30]]), lengths_to_offsets([40, 30]), 4000
    )
    b[30:] = 0
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.025
    )
    assert (
        dart_signatures(elements[:40], a, lengths_to_offsets([40]), 4000)
        == signatures[0]
    ).all()


def test_similarity_threshold_is_inclusive():
    words = [f"w{n}" for n in range(15)]
    texts = pa.array(
        [" ".join(words[:count]) for count in (12, 14)] + [" ".join(words[3:])]
    )
    assert link_similar(texts, np.arange(3), 5, 0.8).tolist() == [0, 0, 2]


def test_classes_match_brute_force(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in brute.table(corpus_dir, "documents")
    ]
    assert_rows(near_duplicate_classes(spark, corpus_dir), expected_classes(rows))


def test_oversized_buckets_do_not_miss_matches(spark):
    """Cover template variants, many just below the threshold, and a chain of transitive matches."""
    rng = random.Random(5)
    template = corpus.random_text(rng, 100)
    chain_words = corpus.random_text(rng, 400).split()
    suffixes = [corpus.random_text(rng, rng.randint(4, 16)) for _ in range(60)]
    texts = [
        " ".join([template, *rng.sample(suffixes, rng.randint(1, 3))])
        for _ in range(160)
    ]
    texts += [
        f"{template} {corpus.random_text(rng, rng.randint(5, 60))}" for _ in range(120)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)] + texts[
        :1
    ] * 150
    rows = list(zip(rng.sample(range(5000), len(texts)), texts))
    docs_df = corpus.create_documents_df(spark, rows)
    classes_df = near_duplicates(
        docs_df, similarity=SimilarityConfig(block_shingles=6000)
    )
    assert_rows(classes_df, expected_classes(rows))


def test_keeps_one_unmodified_row_per_class(spark):
    text = corpus.random_text(random.Random(0), 90)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, "alone"),
        (4, None),
        (5, " "),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text", "key"),
        [(*rows[i], "mine") for i in (0, 3, 4)],
    )

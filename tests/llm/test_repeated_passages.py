import random

import pytest

from chatlens.llm.repeated_passages import difference_cover, remove_repeated_passages
from tests.comparing import assert_rows
from tests.llm import corpus


def expected_retained_words(rows, window):
    """Return the words retained per document by checking every window in doc_id order."""
    seen, retained = set(), {}
    for doc_id, text in sorted(rows):
        words = corpus.words(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        retained[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(ngrams)
    return retained


def test_difference_cover_is_complete_and_small():
    assert difference_cover(7) == [0, 1, 3]
    for period in range(1, 60):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) ** 2 <= 3 * period


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 9000), (4, 12), (13, 2), (50, 9000)]
)
def test_anchor_based_deduplication_matches_brute_force(spark, window, vocabulary):
    rng = random.Random(window)

    def random_words(count):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]

    passage = random_words(window + 3)
    shared_spans = [
        passage[rng.randrange(3) :][: window + rng.choice([-1, 0, 1])]
        for _ in range(150)
    ]
    texts = [
        " ".join(
            random_words(rng.randrange(40)) + span + random_words(rng.randrange(9))
        )
        for span in shared_spans
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    deduped_df = remove_repeated_passages(
        corpus.create_documents_df(spark, rows), window=window, slab_bytes=3000
    )
    assert {
        row.doc_id: corpus.words(row.text) for row in deduped_df.collect()
    } == expected_retained_words(rows, window)


def test_preserves_surrounding_text_and_other_columns(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\ta b c y  z b\nc d\nend "),
        (3, None),
        (4, "a\n\nb"),
        (5, ""),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    deduped_df = remove_repeated_passages(
        docs_df.selectExpr("*", "-1 AS n_words"), window=3
    )
    assert deduped_df.columns == [*docs_df.columns, "n_words", "n_removed", "removed"]
    assert_rows(
        deduped_df.select("doc_id", "text", "n_removed", "removed", "slab"),
        [(*row, 0, [], "mine") for row in rows if row[0] != 2]
        + [(2, " x\ty  z \nend ", 6, [(1, 3), (6, 3)], "mine")],
    )


def test_texts_are_shuffled_once(spark, data_dir, capsys):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1

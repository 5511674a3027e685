import random

from chatlens.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicates,
    find_first_occurrences,
)
from tests.comparing import assert_rows
from tests.llm import corpus


def test_find_first_occurrences_handles_hash_collisions():
    contents = [b"a", b"b", b"a", b"", b"b", b"ab"]
    assert find_first_occurrences(contents, [7] * 6, [5, 4, 3, 2, 1, 0]).tolist() == [
        2,
        4,
        2,
        3,
        4,
        5,
    ]


def test_oversized_buckets_are_repartitioned(spark):
    rng = random.Random(0)
    texts = [corpus.random_text(rng, 30) for _ in range(400)]
    rows = list(enumerate(texts + rng.choices(texts, k=400) + texts[:1] * 400))
    docs_df = corpus.create_documents_df(spark, rows).repartition(12)

    all_texts = [text for _, text in rows]
    expected = [
        (n, texts.index(text), all_texts.count(text), n < 400) for n, text in rows
    ]
    assert_rows(exact_duplicates(docs_df, bucket_bytes=12_000), expected)
    assert_rows(drop_exact_duplicates(docs_df, bucket_bytes=12_000), rows[:400])


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "a\n b"),
        (1, "a\n b"),
        (None, "a b"),
        (4, None),
        (5, ""),
        (None, "c"),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    extra_values = ["mine"] * len(corpus.CONFLICTING_COLUMNS)
    assert_rows(
        deduped_df,
        [(*row, *extra_values) for row in [(1, "a\n b"), (4, None), (None, "c")]],
    )


def test_whitespace_sensitive_matching_with_custom_column_names(spark):
    docs_df = corpus.create_documents_df(spark, [(1, "a b"), (2, "a  b"), (3, "a b")])
    docs_df = docs_df.selectExpr("string(doc_id) AS text", "text AS body", "0 AS kept")
    result_df = exact_duplicates(docs_df, "text", "body", ignore_spacing=False)
    assert result_df.columns == ["text", "keep_id", "group_size", "kept"]
    assert_rows(
        result_df, [("1", "1", 2, True), ("2", "2", 1, True), ("3", "1", 2, False)]
    )

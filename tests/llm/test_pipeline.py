"""Pipeline tests on synthetic documents, with one injected test case per stage."""

import random

import pyarrow.parquet as pq
from pyspark import TaskContext

import corpus_pipeline
from tests.comparing import assert_rows
from tests.llm import corpus


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    struct_df = df.selectExpr("struct(*) AS row")
    return struct_df.mapInArrow(yield_then_fail, struct_df.schema).select("row.*")


def test_each_stage_removes_its_injected_case_despite_task_failures(
    spark, tmp_path, encode
):
    rng = random.Random(2)
    clean_texts = [corpus.random_text(rng, 150) for _ in range(10)]
    unique_text = corpus.random_text(rng, 200)
    injected_docs = {
        10: "#### 1234 ++++",
        11: clean_texts[1].replace(" ", "\n"),
        12: clean_texts[2] + " the end",
        13: " ".join(clean_texts[3].split()[20:80]),
        14: " ".join(clean_texts[4].split()[:60]) + " " + unique_text,
    }
    docs_df = corpus.create_documents_df(
        spark, [*enumerate(clean_texts), *injected_docs.items()]
    )
    docs_df = docs_df.selectExpr(
        "*", "'en' AS lang", "'hot' AS source", "0L + length(text) AS n_chars"
    )
    docs_df = corpus.with_conflicting_columns(
        docs_df.selectExpr("*", "0 AS language", "0 AS n_words")
    )

    expected_dtypes = docs_df.dtypes
    for dropped_id, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=10):
        stage(spark, fail_first_attempt(docs_df.coalesce(1)), "").write.parquet(
            f"{tmp_path}/{name}"
        )
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == expected_dtypes
        assert_rows(
            docs_df.select("doc_id"),
            [(n,) for n in range(15) if not 10 <= n <= dropped_id],
        )
    expected_docs = [*enumerate(clean_texts), (14, unique_text)]
    assert_rows(
        docs_df.select("doc_id", "text", "n_chars"),
        [(n, t, len(t)) for n, t in expected_docs],
    )

    packed_df = corpus_pipeline.pack_sequences(
        spark, fail_first_attempt(docs_df), ""
    ).select("doc_id", "ids")
    assert_rows(
        packed_df,
        [(n, corpus.as_binary(encode(text) + [0])) for n, text in expected_docs],
    )


def test_pipeline_handles_edge_case_rows(spark, odd_corpus_dir, tmp_path, encode):
    pieces = corpus_pipeline.run(spark, odd_corpus_dir, str(tmp_path)).collect()
    deduped_texts = pq.read_table(tmp_path / "corpus/substring_dedup")[
        "text"
    ].to_pylist()
    assert 10 <= len(deduped_texts) == len(set(deduped_texts)) and all(
        map(corpus.words, deduped_texts)
    )
    assert sum(piece.length for piece in pieces) == sum(
        len(encode(text)) + 1 for text in deduped_texts
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    assert_rows(corpus_pipeline.run(spark, empty_corpus_dir), [])

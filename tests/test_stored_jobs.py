"""Tests for batch jobs that maintain stored tables, using synthetic conversations."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, raise_error, when

from chatlens.operators.comparisons import moments_by_flag
from chatlens.operators.sentiment import conversation_sentiment
from chatlens.plans.incremental_scores import IncrementalScores
from chatlens.plans.language_store import LanguageStore
from chatlens.plans.latest_verdicts import LatestVerdicts
from chatlens.plans.quarantine import quarantine_conversations
from chatlens.schema import CORPUS_SCHEMA, ENTRIES
from tests.comparing import assert_rows, count_rows_written
from tests.samples import CLEAN, HATE, START, make_chat, deliveries, entry


def test_quarantine_reports_first_matching_reason(spark, tmp_path):
    rows = [
        make_chat("sound"),
        make_chat("no_messages", contents=[], entries=None),
        make_chat("null_content", contents=["a", None], entries=[]),
        make_chat("no_verdicts", entries=None, language=None),
        make_chat("length_mismatch", entries=[CLEAN, None]),
        make_chat("null_flag", entries=[entry(None)], language=""),
        make_chat("no_language", language=""),
    ]
    valid_df, quarantined_df = quarantine_conversations(
        deliveries(spark, rows), str(tmp_path)
    )
    assert valid_df.schema == CORPUS_SCHEMA
    assert_rows(valid_df.select("conversation_id"), [("sound",)])
    expected_reasons = [(row["conversation_id"],) * 2 for row in rows[1:]]
    assert_rows(quarantined_df.select("conversation_id", "reason"), expected_reasons)


def test_replacing_language_preserves_similarly_named_partitions(spark, tmp_path):
    other_languages = [
        "english",
        "English ",
        "English\n",
        "n/a",
        "..",
        "007",
        "中文",
        "x" * 300,
        None,
    ]
    other_languages.append("__HIVE_DEFAULT_PARTITION__")
    store = LanguageStore(spark, f"{tmp_path}/store")
    store.write(
        deliveries(
            spark,
            [make_chat("old", language=x) for x in [*other_languages, "", "English"]],
        )
    )
    assert len(list(tmp_path.glob("store/*=*"))) == len(other_languages) + 1

    store.replace_languages(deliveries(spark, [make_chat("new")] * 2))
    expected = [("old", language) for language in [*other_languages, None]] + [
        ("new", "English")
    ] * 2
    assert_rows(store.read().select("conversation_id", "language"), expected)
    assert_rows(store.read_language("English ").select("language"), [("English ",)])
    assert store.read_language("").count() == 2


def test_read_language_prunes_other_partitions(spark, tmp_path):
    store = LanguageStore(spark, f"{tmp_path}/store")
    store.write(deliveries(spark, [make_chat(), make_chat(language="German")]))
    (german_file,) = tmp_path.glob("store/*=German/*.parquet")
    german_file.write_text("corrupted on purpose")
    assert store.read_language("English").count() == 1


def test_incremental_loads_match_full_run_and_are_idempotent(spark, lexicon, tmp_path):
    loads = {
        "1": [
            make_chat(contents=["bad"], entries=[HATE]),
            make_chat(contents=[""]),
            make_chat(language="German"),
        ],
        "2": [
            make_chat(contents=["great"]),
            make_chat(contents=["poor"], entries=[HATE]),
            make_chat(),
        ],
        "3": [
            make_chat(contents=["not bad"], entries=[HATE]),
            make_chat(entries=None),
            make_chat(),
        ],
    }
    store = IncrementalScores(spark, str(tmp_path), lexicon)
    assert all(
        store.add_load(name, deliveries(spark, rows)) for name, rows in loads.items()
    )
    reopened_store = IncrementalScores(spark, str(tmp_path), scorer=None)
    assert not reopened_store.add_load("3", deliveries(spark, loads["3"]))

    assert reopened_store.scores().count() == 8
    first, _, last = reopened_store.running_moments().orderBy("load").collect()
    assert first == ("1", 2, 1, 0, pytest.approx(-0.5423), None, None, None)
    full_run_df = conversation_sentiment(
        deliveries(spark, sum(loads.values(), [])), lexicon
    )
    assert last[2:] == pytest.approx(
        tuple(moments_by_flag(full_run_df, "conversation").first())
    )


LATER = START + timedelta(days=40)
VERDICT_BATCHES = {
    "march": [
        make_chat("rejudged", entries=[HATE]),
        make_chat("rejudged", user_hash="someone else", entries=None),
        make_chat("untouched", started_at=START - timedelta(days=20)),
        make_chat("anonymous", user_hash=None),
    ],
    "april": [
        make_chat("rejudged", received_at=LATER),
        make_chat("tied", received_at=LATER, entries=[CLEAN, CLEAN, CLEAN]),
        make_chat("tied", received_at=LATER, entries=[HATE]),
        make_chat("tied", received_at=LATER, entries=[HATE, None]),
    ],
}


@pytest.mark.parametrize("order", [("march", "april"), ("april", "march", "march")])
def test_upsert_keeps_latest_verdicts_regardless_of_batch_order(spark, tmp_path, order):
    table = LatestVerdicts(spark, str(tmp_path))
    for name in order:
        table.upsert(name, deliveries(spark, VERDICT_BATCHES[name]))
    assert_rows(
        table.read().select("conversation_id", "entry_count", "flagged_entries"),
        [("rejudged", 1, 0), ("rejudged", 0, 0), ("untouched", 1, 0), ("tied", 2, 1)],
    )
    assert_rows(table.rejected().select("conversation_id"), [("anonymous",)])


def test_upsert_is_incremental_and_idempotent(spark, tmp_path):
    table = LatestVerdicts(spark, str(tmp_path))
    table.upsert("history", deliveries(spark, [make_chat(str(i)) for i in range(2000)]))
    for i in range(20):
        batch_df = deliveries(
            spark, [make_chat(str(i), entries=[HATE], received_at=LATER)]
        )
        upsert = partial(table.upsert, f"late-{i}", batch_df)
        # An upsert occasionally also compacts earlier small batches.
        assert 1 <= count_rows_written(tmp_path, upsert) <= i + 2
        assert count_rows_written(tmp_path, upsert) == 0
    assert_rows(table.read().groupBy("flagged_entries").count(), [(0, 1980), (1, 20)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = LatestVerdicts(spark, f"{tmp_path}/table")
    table.upsert("march", deliveries(spark, VERDICT_BATCHES["march"]))
    rows_before = table.read().collect()

    deliveries(spark, VERDICT_BATCHES["april"]).write.parquet(f"{tmp_path}/april")
    failing_expr = when(
        col("conversation_id") == "tied", raise_error("made-up failure")
    )
    april_df = spark.read.parquet(f"{tmp_path}/april")
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(
            "april", april_df.withColumn(ENTRIES, failing_expr.otherwise(col(ENTRIES)))
        )
    assert_rows(table.read(), rows_before)
    table.upsert("april", april_df)
    assert table.read().count() == 4

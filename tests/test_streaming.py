"""Tests for streaming jobs, restarted for each batch of synthetic deliveries."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import transform

from chatlens.models.lexicon import load_lexicon
from chatlens.operators.reports import report_segments, segment_sentiment
from chatlens.operators.sentiment import conversation_sentiment
from chatlens.schema import CORPUS_SCHEMA, DELIVERY_SCHEMA, ENTRIES, SchemaError
from chatlens.streaming.alerts import RepeatFlagAlerts
from chatlens.streaming.appends import CorpusMerge, MessageScoring
from chatlens.streaming.jobs import read_corpus_stream
from chatlens.streaming.reports import DailyFlags, LiveCategoryReport
from chatlens.streaming.sessions import UserSessions
from tests.comparing import assert_rows, count_rows_written
from tests.samples import CLEAN, HATE, START, make_chat, deliveries, lexicon_table

TICK = timedelta(microseconds=1)
BATCHES = [
    [make_chat("a", ["good", None], [HATE]), make_chat("b", language="German")],
    [make_chat("a", ["good", None], [HATE]), make_chat("c", ["bad"], [CLEAN, HATE])],
]


def timestamp_at(**offset):
    return START + timedelta(**offset)


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job on each batch in order, then replay the last one to simulate crash recovery."""

    def run(job_type, batches, *job_args):
        def run_job():
            job = job_type(spark, f"{tmp_path}/job", *job_args)
            job.catch_up(
                read_corpus_stream(spark, f"{tmp_path}/inbox", DELIVERY_SCHEMA)
            )
            return job

        for batch in batches:
            deliveries(spark, batch).coalesce(1).write.parquet(
                f"{tmp_path}/inbox", mode="append"
            )
            run_job()
        for commits_dir in tmp_path.glob("job/_progress/*/commits"):
            latest_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (f"{latest_batch_id}", f".{latest_batch_id}.crc"):
                (commits_dir / name).unlink()
        return run_job()

    return run


@pytest.fixture(params=[100, 1])
def lexicon(request, spark):
    """Load the same lexicon with and without broadcasting by varying the broadcast threshold."""
    return load_lexicon(lexicon_table(spark), max_broadcast_rows=request.param)


def test_rejects_invalid_schema_in_file_added_after_stream_creation(
    spark, feed, tmp_path
):
    job = feed(CorpusMerge, BATCHES[:1])
    stream_df = read_corpus_stream(spark, f"{tmp_path}/inbox", DELIVERY_SCHEMA)
    entries_without_flag = transform(ENTRIES, lambda entry: entry.dropFields("flagged"))
    invalid_df = deliveries(spark, [make_chat()]).withColumn(
        ENTRIES, entries_without_flag
    )
    pq.write_table(invalid_df.toArrow(), tmp_path / "inbox/un fit.parquet")
    with pytest.raises(
        Exception, match=f"un fit.parquet .* {ENTRIES}.flagged is missing"
    ):
        job.catch_up(stream_df)
    assert job.read().count() == len(BATCHES[0])


@pytest.mark.parametrize("job_type", [UserSessions, RepeatFlagAlerts])
def test_micro_batch_writes_only_affected_rows(spark, tmp_path, job_type):
    def append_batch(rows):
        deliveries(spark, rows).coalesce(1).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )

    def run_job():
        stream_df = read_corpus_stream(
            spark, f"{tmp_path}/inbox", DELIVERY_SCHEMA, maxFilesPerTrigger=1
        )
        job.catch_up(stream_df)

    job = job_type(spark, f"{tmp_path}/job")
    append_batch(
        [make_chat(str(n), entries=[HATE], user_hash=str(n // 3)) for n in range(3000)]
    )
    assert count_rows_written(tmp_path / "job", run_job) >= 1000
    for user_id in range(20):
        append_batch(
            [
                make_chat(
                    entries=[HATE],
                    user_hash=str(user_id),
                    started_at=timestamp_at(hours=1),
                )
            ]
        )
    assert count_rows_written(tmp_path / "job", run_job) <= 2 * 20
    assert job.read().count() == 1020


def test_stream_accepts_empty_directory_but_rejects_invalid_schema(spark, tmp_path):
    assert read_corpus_stream(spark, str(tmp_path)).schema == CORPUS_SCHEMA
    deliveries(spark, [make_chat()]).drop("model").write.parquet(
        str(tmp_path), mode="append"
    )
    with pytest.raises(SchemaError, match="model is missing"):
        read_corpus_stream(spark, str(tmp_path))


def test_merge_writes_each_row_exactly_once(spark, feed):
    expected_df = deliveries(spark, sum(BATCHES, [])).select(CORPUS_SCHEMA.names)
    assert_rows(feed(CorpusMerge, BATCHES).read(), expected_df.collect())


def test_scores_and_flags_each_message(feed, lexicon):
    messages_df = feed(MessageScoring, BATCHES, lexicon).read()
    result_df = messages_df.selectExpr(
        "message_index", "role", "sign(sentiment_score)", "flagged"
    )
    duplicate_rows = [(0, "user", 1, True), (1, "assistant", None, None)]
    assert_rows(result_df, [*duplicate_rows, *duplicate_rows, (0, "user", -1, False)])


def test_message_scoring_compacts_small_batches(spark, tmp_path):
    chat_ids = [str(i) for i in range(9)]
    input_df = deliveries(
        spark, [make_chat(chat_id, ["good"]) for chat_id in chat_ids]
    ).coalesce(1)
    input_df.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/inbox")
    job = MessageScoring(spark, f"{tmp_path}/job", load_lexicon(lexicon_table(spark)))
    job.catch_up(
        read_corpus_stream(
            spark, f"{tmp_path}/inbox", DELIVERY_SCHEMA, maxFilesPerTrigger=1
        )
    )
    assert_rows(
        job.read().select("conversation_id"), [(chat_id,) for chat_id in chat_ids]
    )
    assert len({file.rpartition("/")[0] for file in job.read().inputFiles()}) == 2


def test_streaming_report_matches_batch_report(spark, feed, lexicon):
    scored_df = conversation_sentiment(deliveries(spark, sum(BATCHES, [])), lexicon)
    expected = segment_sentiment(scored_df, report_segments()).collect()
    assert_rows(feed(LiveCategoryReport, [[], *BATCHES], lexicon).read(), expected)


def test_daily_counts_include_rows_at_most_one_day_late(feed):
    end_of_day = timestamp_at(days=1) - TICK
    batches = [
        [make_chat(entries=[HATE]), make_chat(started_at=timestamp_at(days=2) - TICK)],
        [
            make_chat(started_at=end_of_day, received_at=timestamp_at(days=2) - TICK),
            make_chat("late", started_at=end_of_day, received_at=timestamp_at(days=2)),
            make_chat(
                "early",
                started_at=timestamp_at(days=90),
                received_at=timestamp_at(days=2),
            ),
            make_chat("undated", started_at=None, received_at=timestamp_at(days=2)),
        ],
        [make_chat(started_at=timestamp_at(days=2), model="m")],
    ]
    job = feed(DailyFlags, batches)
    days = [timestamp_at(days=n).date() for n in range(3)]
    assert_rows(
        job.read(), [(days[0], None, 2, 1), (days[1], None, 1, 0), (days[2], "m", 1, 0)]
    )
    assert_rows(
        job.set_aside().select("conversation_id"), [("late",), ("early",), ("undated",)]
    )


def test_daily_counts_include_backfilled_rows(feed):
    days = [timestamp_at(days=n) for n in (30, 60, 0)]
    job = feed(DailyFlags, [[make_chat(started_at=day)] for day in days])
    assert_rows(job.read(), [(day.date(), None, 1, 0) for day in days])


def test_late_row_merges_two_sessions(feed):
    late_event_time = timestamp_at(minutes=30)
    cutoff = late_event_time + timedelta(days=30)
    batches = [
        [
            make_chat(),
            make_chat(started_at=timestamp_at(hours=1)),
            make_chat(started_at=timestamp_at(minutes=90) + TICK),
        ],
        [make_chat(started_at=cutoff), make_chat(started_at=cutoff, user_hash=None)],
        [
            make_chat(started_at=late_event_time, received_at=cutoff, entries=[HATE]),
            make_chat(started_at=late_event_time, received_at=cutoff + TICK),
            make_chat(started_at=timestamp_at(days=70)),
        ],
    ]
    single_chat_sessions = [
        ("u", start, start, 1, 0)
        for start in (timestamp_at(minutes=90) + TICK, cutoff, timestamp_at(days=70))
    ]
    assert_rows(
        feed(UserSessions, batches).read(),
        [("u", START, timestamp_at(hours=1), 3, 1), *single_chat_sessions],
    )


def test_alerts_count_first_deliveries_in_seven_day_window(feed):
    def make_flagged_chat(chat_id, received_at):
        return make_chat(chat_id, entries=[HATE], received_at=received_at)

    window_end = timestamp_at(hours=168)
    batches = [
        [make_chat("not toxic")],
        [
            make_flagged_chat("a", START),
            make_flagged_chat("b", START + TICK),
            make_flagged_chat("c", window_end - TICK),
        ]
        + [make_flagged_chat("d", window_end)],
        [
            make_flagged_chat("e", window_end),
            make_flagged_chat("a", window_end),
            make_flagged_chat("b", timestamp_at(days=400)),
        ],
    ]
    assert_rows(
        feed(RepeatFlagAlerts, batches).read(),
        [("u", window_end - TICK, 3), ("u", window_end, 4)],
    )

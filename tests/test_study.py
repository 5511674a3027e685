import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error, transform

from chatlens.models.lexicon import load_lexicon
from chatlens.models.vader import load_vader
from chatlens.plans.analyses import ANALYSES, analyse_stored_scores
from chatlens.plans.study import STAGES, Study, UnfinishedStageError, run_study
from chatlens.queries.catalog import all_jobs
from chatlens.queries.dataset import Dataset, InputSelection
from chatlens.queries.sql import load_expected_sql
from chatlens.schema import CORPUS_SCHEMA, ENTRIES, SCORE, SchemaError
from chatlens.sources.corpora import CorpusSource
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import LEXICON, make_chat, deliveries, entry, lexicon_table


class FailingScorer:
    fingerprint = "failing"

    def score(self, df, text):
        return df.withColumn(SCORE, raise_error("made-up failure").cast("float"))


@pytest.fixture
def sources(spark, odd_data_dir):
    return list(Dataset(spark, odd_data_dir).sources.values())


def test_rerun_overwrites_previous_output(spark, sources, lexicon, tmp_path):
    first_run = run_study(spark, sources, str(tmp_path), lexicon).collect()
    assert [row.stage for row in first_run] == list(STAGES)
    assert_rows(run_study(spark, sources, str(tmp_path), lexicon), first_run)

    study = Study(spark, sources, str(tmp_path))
    corpus_columns = CORPUS_SCHEMA.names
    assert study.read("merge_corpora").schema == CORPUS_SCHEMA
    assert study.read("message_sentiment").columns == [
        *corpus_columns,
        "message_index",
        SCORE,
    ]
    scored_df = study.read("conversation_sentiment")
    assert scored_df.columns == [*corpus_columns, "full_conversation_text", SCORE]
    (report_path,) = tmp_path.glob("category_report/*.csv")
    lines = report_path.read_text().splitlines()
    assert lines[0] == "avg_sentiment,category" and len(lines) == 15


def test_resume_skips_finished_stages_and_reruns_unfinished(
    spark, sources, lexicon, tmp_path
):
    study = Study(spark, sources, str(tmp_path), lexicon)
    study.run(["category_report"])
    expected = study.read("category_report").collect()

    with pytest.raises(Exception, match="made-up failure"):
        Study(spark, sources, str(tmp_path), FailingScorer()).run(["category_report"])
    for stage in ("conversation_sentiment", "category_report"):
        with pytest.raises(UnfinishedStageError):
            study.read(stage)

    merged_files = set(Path(study.path("merge_corpora")).iterdir())
    assert list(study.run(["category_report"], resume=True).values()) == [
        "skipped",
        "ran",
        "ran",
    ]
    assert set(Path(study.path("merge_corpora")).iterdir()) == merged_files
    assert_rows(study.read("category_report"), expected)
    assert set(study.run(["category_report"], resume=True).values()) == {"skipped"}


def test_changing_sources_invalidates_all_stages(spark, sources, tmp_path):
    Study(spark, sources, str(tmp_path)).run(["token_estimate"])
    actions = Study(spark, sources[:1], str(tmp_path)).run(
        ["token_estimate"], resume=True
    )
    assert set(actions.values()) == {"ran"}


def test_resume_reruns_only_invalidated_stages(spark, lexicon, tmp_path):
    def append_to_source(*rows):
        deliveries(spark, rows).write.parquet(f"{tmp_path}/source", mode="append")

    def run_stale_stages(*study_args):
        study = Study(
            spark,
            [CorpusSource([f"{tmp_path}/source"])],
            f"{tmp_path}/study",
            *study_args,
        )
        return {
            stage for stage, action in study.run(resume=True).items() if action == "ran"
        }

    sentiment_stages = set(STAGES) - {"merge_corpora", "token_estimate"}
    append_to_source(make_chat())
    assert run_stale_stages(lexicon) == set(STAGES)
    assert run_stale_stages(load_lexicon(lexicon_table(spark, LEXICON[::-1]))) == set()
    append_to_source(make_chat(language="French", entries=[entry(True, "sexual")]))
    assert run_stale_stages(lexicon) == set(STAGES)
    assert (
        run_stale_stages(load_lexicon(lexicon_table(spark, LEXICON[1:])))
        == sentiment_stages
    )
    assert (
        run_stale_stages(load_vader(lexicon_table(spark, LEXICON[1:])))
        == sentiment_stages
    )
    assert (
        run_stale_stages(load_vader(lexicon_table(spark, LEXICON[1:])), "French")
        == sentiment_stages
    )
    assert run_stale_stages(None, "French", "sexual") == {"hate_comparison"}

    reopened_study = Study.open(spark, f"{tmp_path}/study")
    assert reopened_study.merge_counts() == ([2], [2], 2)
    assert reopened_study.read("hate_comparison").first().n_toxic == 1
    with pytest.raises(ValueError, match="unknown category"):
        run_stale_stages(lexicon, "French", "self-harm")


@pytest.mark.parametrize("job", ["merge_corpora", "run_study", "source_schema_check"])
def test_schema_error_reports_field_missing_from_last_shard(
    spark, odd_data_dir, tmp_path, job
):
    valid_df = deliveries(spark, [make_chat()])
    invalid_df = valid_df.withColumn(
        ENTRIES, transform(ENTRIES, lambda e: e.dropFields("flagged"))
    )
    shards = [f"{tmp_path}/{i:02d}.parquet" for i in range(18)]
    for shard, table in zip(shards, [valid_df.toArrow()] * 17 + [invalid_df.toArrow()]):
        pq.write_table(table, shard)
    for input_paths in (shards, [str(tmp_path)]):
        inputs = InputSelection(
            odd_data_dir, {"chats_b": input_paths}, study=f"{tmp_path}/study"
        )
        with pytest.raises(
            SchemaError, match=f"17.parquet .* {ENTRIES}.flagged is missing"
        ):
            all_jobs()[job](spark, inputs)
    assert not (tmp_path / "study").exists()


def test_analyses_from_stored_scores_match_reference_sql(spark, odd_data_dir, tmp_path):
    dataset = Dataset(spark, odd_data_dir)
    study = dataset.study(str(tmp_path), dataset.lexicon())
    study.run(["conversation_sentiment"])
    with pytest.raises(UnfinishedStageError, match="message_sentiment"):
        analyse_stored_scores(spark, study.folder, f"{tmp_path}/analyses")

    study.run(["message_sentiment"], resume=True)
    assert (
        analyse_stored_scores(spark, study.folder, f"{tmp_path}/analyses").count() == 8
    )
    for name in ANALYSES:
        analysis_df = spark.read.parquet(f"{tmp_path}/analyses/{name}")
        assert_matches_sql(analysis_df, load_expected_sql()[name], odd_data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "welch_test",
        "sentiment_cube",
        "daily_trend",
        "reply_behaviour",
        "joined_vs_message_scores",
    ],
)
def test_job_reuses_scores_from_finished_study(
    spark, odd_data_dir, tmp_path, capsys, job
):
    inputs = InputSelection(odd_data_dir, study=str(tmp_path))
    all_jobs()[job](spark, inputs)
    files_before = set(tmp_path.rglob("*.parquet"))

    result_df = all_jobs()[job](spark, inputs)
    result_df.explain()
    assert not re.search("Python|chats_[ab]", capsys.readouterr().out)
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert_matches_sql(result_df, load_expected_sql()[job], odd_data_dir)


def test_writes_nothing_if_any_source_schema_is_invalid(
    spark, sources, odd_data_dir, tmp_path
):
    invalid_source = CorpusSource([f"{odd_data_dir}/opinions.parquet"])
    with pytest.raises(SchemaError, match="opinions.parquet"):
        Study(spark, [*sources, invalid_source], str(tmp_path)).run(["merge_corpora"])
    assert not list(tmp_path.iterdir())


def test_source_is_never_overwritten(spark, sources, tmp_path):
    first_study = Study(spark, sources, str(tmp_path))
    first_study.run(["merge_corpora"])
    with pytest.raises(ValueError, match="where a stage would be written"):
        Study(
            spark, [CorpusSource([first_study.path("merge_corpora")])], str(tmp_path)
        ).run()
    assert first_study.is_finished("merge_corpora")

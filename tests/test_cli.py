import shutil

import pytest
from pyspark.errors import AnalysisException

from chatlens import cli
from chatlens.models.lexicon import read_lexicon_table
from tests import brute_force as brute

RENAME = "conversation_hash=conversation_id"


@pytest.fixture
def run(spark, odd_data_dir, tmp_path):
    """Return a CLI runner that expands {data} and {tmp} to paths and collects the saved result."""

    def run_command(command, save="result"):
        arguments = command.format(data=odd_data_dir, tmp=tmp_path).split()
        cli.main([*arguments, "--save", f"{tmp_path}/{save}"])
        return spark.read.parquet(f"{tmp_path}/{save}").collect()

    return run_command


def test_study_skips_completed_stages_on_resume(run):
    command = "study --source {data}/chats_a.parquet --source {data}/chats_b.parquet"
    command += (
        " --lexicon {data}/lexicon.parquet --output {tmp}/study --rename " + RENAME
    )
    run(command + " --stages merge_corpora")
    resumed = run(command + " --stages token_estimate --resume", save="resumed")
    actions = {row.stage: row.action for row in resumed}
    assert actions == {"merge_corpora": "skipped", "token_estimate": "ran"}


def test_invalid_source_schema_exits_with_one_line_error(run):
    with pytest.raises(
        SystemExit, match="chats_a.parquet .* conversation_id is missing"
    ):
        run(
            "write_corpus_by_language --source {data}/chats_a.parquet --output {tmp}/store"
        )


def test_save_does_not_overwrite_existing_directory(run):
    assert len(run("row_count_audit {data}")) == 5
    with pytest.raises(AnalysisException, match="already exists"):
        run("row_count_audit {data}")


def test_job_writes_only_to_output_subdirectory(run, tmp_path):
    (tmp_path / "precious").touch()
    assert run("filter_category {data} --output {tmp}")
    assert {path.name for path in tmp_path.iterdir()} == {"precious", "hate", "result"}


def test_job_accepts_shards_language_and_category_options(run, odd_data_dir, tmp_path):
    shutil.copy(f"{odd_data_dir}/chats_b.parquet", tmp_path / "more.parquet")
    options = " --shards chats_b {data}/chats_b.parquet {tmp}/more.parquet --study {tmp}/study"
    (comparison,) = run(
        "hate_comparison {data} --language english --category sexual" + options
    )
    rows = brute.load_all_chats(odd_data_dir) + brute.table(odd_data_dir, "chats_b")
    rows = [
        row for row in rows if row["language"] == "english" and brute.join_contents(row)
    ]
    matches = [row for row in rows if "sexual" in brute.flagged_categories(row)]
    assert (
        comparison.n_non_toxic
        == sum(brute.entry_flags(row).count(False) for row in matches)
        > 0
    )

    assert (
        len(
            run("analyse {tmp}/study --analyses rank_tests --output {tmp}/ranks", "one")
        )
        == 1
    )
    with pytest.raises(SystemExit, match="message_sentiment is unfinished"):
        run("analyse {tmp}/study --output {tmp}/all")


def test_ingest_commands_load_delivery_into_tables(run, odd_data_dir):
    rows = brute.table(odd_data_dir, "chats_a")
    source_args = " --source {data}/chats_a.parquet --rename " + RENAME

    languages = run(
        "write_corpus_by_language --output {tmp}/store" + source_args, "languages"
    )
    assert sum(language.row_count for language in languages) == len(rows)

    command = "score_new_deliveries --batch 1 --lexicon {data}/lexicon.parquet --output {tmp}/s"
    (load_summary,) = run(command + source_args, "loads")
    assert load_summary.rows_added == sum(row["language"] == "English" for row in rows)

    latest = run(
        "upsert_latest_verdicts --batch 1 --output {tmp}/v" + source_args, "latest"
    )
    keys = {
        (row["conversation_hash"], row["user_hash"], row["started_at"]) for row in rows
    }
    assert sorted(row[:3] for row in latest) == sorted(
        key for key in keys if None not in key
    )


def test_stream_reads_inboxes_with_different_schemas(run, odd_data_dir, tmp_path):
    for source in "ab":
        (tmp_path / source).mkdir()
        shutil.copy(f"{odd_data_dir}/chats_{source}.parquet", tmp_path / source)
    command = (
        "stream_category_report --lexicon {data}/lexicon.parquet --output {tmp}/job"
    )
    report = run(command + " --inbox {tmp}/b --inbox {tmp}/a " + RENAME)
    assert max(row.scored_count for row in report) == len(
        brute.scored_chats(odd_data_dir)
    )


def test_text_lexicon_adds_modifiers_and_keeps_last_duplicate(spark, tmp_path):
    lines = [
        "good\t1.0\t0.9\t[1, 2]",
        '"-:\t-1.5\t0.5',
        "good\t1.9\t0.9",
        "very\t0.2\t0.1",
        "",
    ]
    (tmp_path / "words.txt").write_text("\r\n".join(lines))
    rows = read_lexicon_table(spark, f"{tmp_path}/words.txt").collect()
    by_token = {row.token: (row.kind, row.valence) for row in rows}
    assert len(by_token) == len(rows)
    assert [
        by_token[token] for token in ("good", '"-:', "very", "barely", "isn't")
    ] == [
        ("valence", 1.9),
        ("valence", -1.5),
        ("valence", 0.2),
        ("dampener", None),
        ("negator", None),
    ]

from pathlib import Path
from types import SimpleNamespace

import pytest

from chatlens.session import set_default_checkpoint_dir
from chatlens.sources.batches import BatchTable
from chatlens.sources.changes import ChangeTable
from chatlens.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    checkpointed,
    materialize,
    create_scratch_folder,
    working_tables,
)
from chatlens.sources.small import create_small_df
from chatlens.sources.tables import scan_stage, write_csv, write_parquet
from tests.comparing import assert_rows


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", \\',
        "two\nlines",
        "crlf\r\nend\r",
        "#x",
        "😀",
        '""',
    ]
    rows = list(zip(texts, range(len(texts))))
    assert_rows(
        write_csv(
            create_small_df(spark, rows, "text string, id int"), f"{tmp_path}/csv"
        ),
        rows,
    )


def test_write_parquet_overwrites_existing_data(spark, tmp_path):
    write_parquet(spark.range(5), f"{tmp_path}/table")
    write_parquet(spark.range(1), f"{tmp_path}/table")
    assert_rows(scan_stage(spark, f"{tmp_path}/table"), [(0,)])


def test_commit_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    assert_rows(table.read(), [])
    table.commit(9, spark.range(1))
    table.commit(9, spark.range(7))
    spark.range(50).write.parquet(f"{tmp_path}/000000000010")
    assert_rows(table.read(), [(0,)])

    table.commit(10, spark.range(1, 2))
    assert_rows(table.read(), [(0,), (1,)])


def totals_table(spark, table_dir):
    def sum_by_id(changes):
        return changes.groupBy("id").sum("n").toDF("id", "n")

    return ChangeTable(spark, str(table_dir), "id long, n long", sum_by_id)


def create_ones_df(spark, count):
    return spark.range(count).selectExpr("id", "1L AS n")


def test_small_batches_are_compacted_without_rewriting_large_segment(spark, tmp_path):
    table = totals_table(spark, tmp_path)
    table.append("history", create_ones_df(spark, 5000))
    history_files = set(tmp_path.glob("segment-*/*.parquet"))
    for number in range(20):
        table.append(f"batch-{number}", create_ones_df(spark, 1))
    for replayed_batch in ("history", "batch-7", "batch-19"):
        totals_table(spark, tmp_path).append(replayed_batch, create_ones_df(spark, 1))

    assert_rows(table.read().filter("id < 2"), [(0, 21), (1, 1)])
    input_files = {
        Path(file.removeprefix("file:")) for file in table.read().inputFiles()
    }
    assert (
        history_files <= input_files and len({file.parent for file in input_files}) <= 8
    )
    assert not table.superseded()


def test_superseded_segments_from_other_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    totals_table(spark, tmp_path).replace(0, create_ones_df(spark, 9))
    (first_segment,) = tmp_path.glob("segment-*")
    table = totals_table(spark, tmp_path)
    for batch in (1, 2, 3):
        table.replace(batch, create_ones_df(spark, batch))
    assert table.read().count() == 3 and len(list(tmp_path.glob("segment-*"))) == 3
    assert f"file:{first_segment}" in table.superseded()


def test_truncated_manifest_falls_back_to_previous_version(spark, tmp_path):
    table = totals_table(spark, tmp_path)
    for batch, count in enumerate([0, 1, 1]):
        table.append(batch, create_ones_df(spark, count))
    (tmp_path / "._manifest-1.json.crc").unlink()
    (tmp_path / "_manifest-1.json").write_text('{"cut short on purpose')
    assert_rows(table.read(), [(0, 1)])
    table.append(2, create_ones_df(spark, 1))
    assert_rows(table.read(), [(0, 2)])


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "10:30"])
def test_commit_rejects_unsafe_batch_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="batch name"):
        BatchTable(spark, f"{tmp_path}/table", "id long").commit(name, spark.range(1))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(shared_dir.removeprefix("file:") in file for file in files)


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark, "numbers") as store:
        stored_df = store(spark.range(3))
        files = stored_df.inputFiles()
        result = checkpointed(stored_df)
    assert result.count() == 3
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    set_default_checkpoint_dir(session)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(session, "numbers")

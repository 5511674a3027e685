"""DataFrame assertions that ignore row order and tolerate floating-point error."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    columns, rows = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_rows(df, rows)


def assert_rows(df: DataFrame, expected: list) -> None:
    actual_rows = sorted(map(_normalize_value, df.collect()), key=_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def count_rows_written(folder: Path, action: Callable[[], object]) -> int:
    """Run `action` and count the rows in the Parquet files it adds under `folder`."""
    existing_files = set(folder.rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(folder.rglob("*.parquet")) - existing_files
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, tuple) and isinstance(wanted, tuple):
        return len(actual) == len(wanted) and all(map(_values_match, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float | int):
        return math.isclose(actual, wanted, rel_tol=1e-7, abs_tol=1e-12)
    return actual == wanted

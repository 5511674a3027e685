"""Compare jobs that have a SQL equivalent with DuckDB on regular, edge-case and empty tables."""

from pathlib import Path

import pytest

from chatlens.llm import queries
from chatlens.queries.sql import load_expected_sql
from tests.comparing import assert_matches_sql

EXPECTED_SQL = load_expected_sql(Path(queries.__file__).with_name("sql"))


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_reference_sql(spark, corpus_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, corpus_dir), EXPECTED_SQL[name], corpus_dir
    )

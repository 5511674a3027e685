"""Compare every job that has a SQL equivalent with DuckDB, on regular and edge-case data."""

import pytest

from chatlens.operators.comparisons import document_label_comparison
from chatlens.queries.catalog import all_jobs
from chatlens.queries.dataset import Dataset
from chatlens.queries.sql import load_expected_sql
from tests.comparing import assert_matches_sql

EXPECTED_SQL = load_expected_sql()


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_expected_sql(spark, any_data_dir, name):
    assert_matches_sql(
        all_jobs()[name](spark, any_data_dir), EXPECTED_SQL[name], any_data_dir
    )


def test_label_comparison_matches_sql_above_broadcast_limit(spark, odd_data_dir):
    dataset = Dataset(spark, odd_data_dir)
    tables = dataset.table("documents"), dataset.table("labels")
    result = document_label_comparison(
        *tables, dataset.lexicon(), max_broadcast_labels=0
    )
    assert_matches_sql(result, EXPECTED_SQL["document_label_comparison"], odd_data_dir)

"""Test that job output is unchanged when every task reading the corpus fails once mid-execution."""

import pytest
from pyspark import TaskContext

from chatlens.models.joined_lexicon import JoinedLexicon
from chatlens.operators.sampling import sampled_category_report
from chatlens.operators.sentiment import whole_and_message_scores
from chatlens.operators.users import user_profiles
from chatlens.plans.merging import audited_merge
from chatlens.queries.dataset import Dataset
from tests.comparing import assert_rows

JOBS = {
    "observed counts": lambda dataset, df: audited_merge(
        {"a": df}, dataset.output(None, "merge")
    ),
    "sampled ranges": lambda dataset, df: user_profiles(df),
    "random tickets": lambda dataset, df: sampled_category_report(
        df, dataset.lexicon(), 5
    ),
    "row ids": lambda dataset, df: whole_and_message_scores(
        df, JoinedLexicon(dataset.table("lexicon"))
    ),
}


def with_failing_attempts(df, num_failures):
    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < num_failures:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("name", JOBS)
def test_task_retry_does_not_change_output(spark, odd_data_dir, name):
    dataset = Dataset(spark, odd_data_dir)
    baseline_df, retried_df = (
        with_failing_attempts(dataset.deliveries(), num_failures)
        for num_failures in (0, 1)
    )
    assert_rows(
        JOBS[name](dataset, retried_df), JOBS[name](dataset, baseline_df).collect()
    )

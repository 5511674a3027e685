import os

import pytest
from pyspark.sql import SparkSession

from chatlens.models.lexicon import load_lexicon
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose jobs that depend on the session time zone.
    # Failed tasks are retried once to mimic a cluster.
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": 10_000,
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    return (
        SparkSession.builder.master("local[*, 2]").config(map=spark_conf).getOrCreate()
    )


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data_dir(data_dir, tmp_path_factory):
    """Return the path to a small dataset in which nearly every row is an edge case."""
    return samples.write_edge_case_dataset(data_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def lexicon(spark):
    return load_lexicon(samples.lexicon_table(spark))

"""Splitting a corpus into valid and quarantined conversations."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chatlens.operators.audits import validation_failure_reason
from chatlens.schema import CORPUS_SCHEMA
from chatlens.sources.tables import write_parquet


class QuarantineResult(NamedTuple):
    valid: DataFrame
    quarantined: DataFrame


def quarantine_conversations(corpus: DataFrame, folder: str) -> QuarantineResult:
    """Write valid rows to folder/valid and invalid rows to folder/quarantined.

    Quarantined rows keep all their columns and gain a failure reason. Raises RuntimeError if the
    combined row count of the two tables differs from the input row count.
    """
    validated = corpus.withColumn("reason", validation_failure_reason())
    reason = col("reason")
    valid = validated.filter(reason.isNull()).select(CORPUS_SCHEMA.names)
    result = QuarantineResult(
        write_parquet(valid, f"{folder}/valid"),
        write_parquet(validated.filter(reason.isNotNull()), f"{folder}/quarantined"),
    )
    expected = corpus.count()
    actual = sum(table.count() for table in result)
    if actual != expected:
        raise RuntimeError(
            f"{expected} conversations were read, but {actual} are stored in {folder}"
        )
    return result

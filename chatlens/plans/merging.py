"""Merging corpora and collecting audit metrics in a single pass."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from chatlens.operators.audits import size_aggregates
from chatlens.operators.conform import union_corpora, union_labelled
from chatlens.sources.corpora import CorpusSource
from chatlens.sources.small import create_small_df
from chatlens.sources.tables import write_parquet

_SIZE_METRICS = ("row_count", "message_count", "entry_count")
_AUDIT_SCHEMA = "stage string, row_count long, message_count long, entry_count long"


class MergeCounts(NamedTuple):
    """Raw and conformed row counts per source, and the row count of the combined table."""

    raw: list[int]
    conformed: list[int]
    combined: int


def audited_merge(corpora: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the conformed corpora as one table; return size metrics for each and for 'combined'.

    The metrics are observed during the write, so the whole job is a single action.
    """
    stored, metrics = _merge_with_metrics(list(corpora.values()), path)
    stage_metrics = zip([*corpora, "combined"], metrics)
    rows = [
        [stage, *[counts[name] for name in _SIZE_METRICS]]
        for stage, counts in stage_metrics
    ]
    return create_small_df(stored.sparkSession, rows, _AUDIT_SCHEMA)


def merge_and_reconcile_counts(
    sources: Sequence[CorpusSource], conformed: Sequence[DataFrame], path: str
) -> tuple[DataFrame, MergeCounts]:
    """Write the conformed sources as one table. Raises RuntimeError on a row count mismatch.

    Raw counts come from the Parquet footers while the merge runs, so the data is read only once.
    """
    spark = conformed[0].sparkSession
    footer_reader = spark.read.schema(StructType())
    scans = {
        str(i): footer_reader.parquet(*source.paths) for i, source in enumerate(sources)
    }
    count_raw = union_labelled(scans).groupBy("source").count().collect
    with ThreadPoolExecutor(1) as pool:
        count_future = pool.submit(inheritable_thread_target(spark)(count_raw))
        stored, metrics = _merge_with_metrics(conformed, path)
    raw_counts = dict(count_future.result())
    expected = [raw_counts.get(source_id, 0) for source_id in scans]
    *actual, total = (counts["row_count"] for counts in metrics)
    if expected != actual or sum(expected) != total:
        raise RuntimeError(
            f"the sources have {expected} rows, but {actual} were merged into {path}"
        )
    return stored, MergeCounts(expected, actual, total)


def _merge_with_metrics(
    corpora: Sequence[DataFrame], path: str
) -> tuple[DataFrame, list[dict]]:
    """Write the union and return it with size metrics for each corpus, followed by the totals."""
    observations = [Observation() for _ in range(len(corpora) + 1)]
    dfs = [
        corpus.observe(obs, *size_aggregates())
        for corpus, obs in zip(corpora, observations)
    ]
    stored = write_parquet(
        union_corpora(*dfs).observe(observations[-1], *size_aggregates()), path
    )
    return stored, [obs.get for obs in observations]

"""Streaming aggregations: the category report and daily counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter

from chatlens.functions.moderation import is_toxic
from chatlens.models.scorers import Scorer
from chatlens.operators.reports import report_segments, segment_sentiment
from chatlens.operators.selection import filter_language
from chatlens.operators.sentiment import conversation_sentiment
from chatlens.schema import DELIVERY_SCHEMA, ENGLISH, ENTRIES, MESSAGES
from chatlens.sources.changes import ChangeTable
from chatlens.streaming.appends import parquet_append_writer
from chatlens.streaming.jobs import StreamJob, delivered_within

_REPORT_SCHEMA = "category string, scored_count long, avg_sentiment double"
_DAILY_COUNTS_SCHEMA = (
    "chat_date date, model string, conversation_count long, toxic_count long"
)


class LiveCategoryReport(StreamJob):
    """Incrementally updates the 14-row category report, which is the job's only state."""

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer, language: str = ENGLISH
    ):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._language = language
        self._report = ChangeTable(
            spark, f"{folder}/report", _REPORT_SCHEMA, _merge_reports
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        filtered_df = filter_language(stream, self._language).select(
            "language", MESSAGES, ENTRIES
        )
        return {"report": filtered_df.writeStream.foreachBatch(self._absorb)}

    def read(self) -> DataFrame:
        return self._report.read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._report.has(batch_id):
            scored_df = conversation_sentiment(batch_df, self._scorer, self._language)
            batch_report = segment_sentiment(scored_df, report_segments())
            self._report.replace(
                batch_id, batch_report.unionByName(self._report.read())
            )


class DailyFlags(StreamJob):
    """Counts total and toxic conversations per start date and model, quarantining late rows.

    Lateness depends only on a row's `started_at` and `received_at`, so every row is either counted
    or quarantined regardless of file arrival order. No watermark is needed because the state holds
    only one row per date and model.
    """

    def __init__(
        self, spark: SparkSession, folder: str, delay: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, folder)
        self._delay = delay
        self._counts = ChangeTable(
            spark, f"{folder}/counts", _DAILY_COUNTS_SCHEMA, _get_latest_counts
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_on_time = delivered_within(self._delay)
        counts = (
            stream.filter(is_on_time)
            .withColumns(
                {"chat_date": col("started_at").cast("date"), "toxic": is_toxic()}
            )
            .groupBy("chat_date", "model")
            .agg(
                F.count("*").alias("conversation_count"),
                count_if("toxic").alias("toxic_count"),
            )
        )
        return {
            "counts": counts.writeStream.outputMode("update").foreachBatch(self._store),
            "set_aside": parquet_append_writer(
                stream.filter(~is_on_time), f"{self.folder}/set_aside"
            ),
        }

    def read(self) -> DataFrame:
        """Return the counts for all dates, including those that can still receive rows."""
        return self._counts.read()

    def set_aside(self) -> DataFrame:
        """Return quarantined rows: late, received before they started, or missing a start time."""
        return self.spark.read.schema(DELIVERY_SCHEMA).parquet(
            f"{self.folder}/set_aside"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._counts.has(batch_id):
            # Already written before a crash. The replay must still run to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self._counts.append(batch_id, batch_df)


def _merge_reports(reports: DataFrame) -> DataFrame:
    count = col("scored_count")
    weighted_mean = try_divide(F.sum(count * col("avg_sentiment")), F.sum(count))
    merged_df = reports.groupBy("category").agg(
        F.sum(count).alias("scored_count"), weighted_mean.alias("avg_sentiment")
    )
    sort_key = array_position(lit(list(report_segments())), col("category"))
    return merged_df.coalesce(1).sortWithinPartitions(sort_key)


def _get_latest_counts(updates: DataFrame) -> DataFrame:
    """Return the latest counts per date and model. Counts only increase, so the max is the latest."""
    max_exprs = [
        F.max(name).alias(name) for name in ("conversation_count", "toxic_count")
    ]
    return updates.groupBy("chat_date", "model").agg(*max_exprs)

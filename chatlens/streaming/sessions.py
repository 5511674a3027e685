"""Incremental sessionization of user conversations, which can arrive weeks late."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from chatlens.functions.moderation import is_toxic
from chatlens.functions.times import time_bucket
from chatlens.sources.changes import ChangeTable
from chatlens.streaming.jobs import StreamJob, delivered_within

SESSION_GAP = timedelta(minutes=30)

_SESSIONS_SCHEMA = """
    user_hash string, first_start timestamp_ntz, last_start timestamp_ntz,
    conversation_count long, toxic_count long
"""


def build_partial_sessions(
    conversations: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate (user_hash, started_at, toxic) rows to one partial session per user and time bucket.

    Buckets are `gap` wide, so a user's rows in one bucket always share a session. At the default
    gap this yields at most 48 partial sessions per user per day, and most of the aggregation
    happens map-side.
    """
    bucket = time_bucket(col("started_at"), gap).alias("slot")
    partial_sessions = conversations.groupBy("user_hash", bucket).agg(
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        count("*").alias("conversation_count"),
        count_if("toxic").alias("toxic_count"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most `gap` apart."""
    user_window = Window.partitionBy("user_hash").orderBy("first_start")
    previous_end = F.max("last_start").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "begins", col("first_start") > previous_end + lit(gap)
        )
        .withColumn("session", count_if("begins").over(user_window))
        .groupBy("user_hash", "session")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("conversation_count").alias("conversation_count"),
            F.sum("toxic_count").alias("toxic_count"),
        )
        .drop("session")
    )


class UserSessions(StreamJob):
    """Writes each session immediately and updates it as late rows arrive.

    Spark's session_window would not emit a session until the watermark passed it, 30 days later by
    default. Instead, each micro-batch writes its own partial sessions without reading any history.
    Adjacent sessions are merged on read, and permanently during compaction.
    Files may arrive in any order. Rows delivered later than `delay` are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = SESSION_GAP,
        delay: timedelta = timedelta(days=30),
    ):
        super().__init__(spark, folder)
        self._gap = gap
        self._delay = delay
        self._sessions = ChangeTable(
            spark,
            f"{folder}/sessions",
            _SESSIONS_SCHEMA,
            lambda df: merge_sessions(df, gap),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = stream.filter(
            col("user_hash").isNotNull() & delivered_within(self._delay)
        )
        conversations = valid_df.select(
            "user_hash", "started_at", is_toxic().alias("toxic")
        )
        return {"sessions": conversations.writeStream.foreachBatch(self._absorb)}

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sessions.append(batch_id, build_partial_sessions(batch_df, self._gap))

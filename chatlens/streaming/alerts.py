"""Alerts for users with repeated toxic conversations in a rolling window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from chatlens.functions.moderation import is_toxic
from chatlens.functions.times import time_bucket
from chatlens.operators.skew import running_totals
from chatlens.schema import CONVERSATION_IDENTITY
from chatlens.sources.changes import ChangeTable
from chatlens.sources.small import MAX_BROADCAST_ROWS
from chatlens.streaming.jobs import StreamJob

_INCIDENTS_SCHEMA = """
    conversation_id string, user_hash string, started_at timestamp_ntz, incident_at timestamp_ntz,
    day date
"""
_ALERTS_SCHEMA = "user_hash string, alert_at timestamp_ntz, incident_count long"


def recent_incident_counts(incidents: DataFrame, period: timedelta) -> DataFrame:
    """Count each user's incidents in the trailing `period` ending at each incident time.

    Each incident emits +1 at its timestamp and -1 one period later. The running total of these
    deltas is computed in hourly buckets, which spreads a skewed user across many tasks.
    """
    delta = col("change")
    incident_at = col("incident_at")
    effective_at = when(delta > 0, incident_at).otherwise(incident_at + lit(period))
    net_deltas = (
        incidents.withColumn("change", explode(lit([1, -1])))
        .groupBy("user_hash", effective_at.alias("alert_at"))
        .agg(F.sum(delta).alias("net"), bool_or(delta > 0).alias("is_incident"))
    )
    hour_bucket = time_bucket(col("alert_at"), timedelta(hours=1))
    totals = running_totals(
        net_deltas, ["net"], ["alert_at"], ["user_hash"], ranges=hour_bucket
    )
    return totals.filter("is_incident").select(
        "user_hash", "alert_at", col("running_net").alias("incident_count")
    )


class RepeatFlagAlerts(StreamJob):
    """Writes an alert whenever a user's toxic conversation count in a period reaches a threshold.

    Each toxic conversation is one incident, timestamped at its first delivery. Duplicates can
    arrive arbitrarily late, so no watermark could safely evict state; deliveries are deduplicated
    against an incidents table instead. That table is partitioned by the later of the incident date
    and the start date, and each micro-batch reads only its own users from the partitions it can
    affect. Input must arrive in `received_at` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = 3,
        period: timedelta = timedelta(hours=168),
    ):
        super().__init__(spark, folder)
        self._threshold = threshold
        self._period = period
        self._incidents = ChangeTable(
            spark, f"{folder}/incidents", _INCIDENTS_SCHEMA, partition_by="day"
        )
        self._alerts = ChangeTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, _deduplicate_alerts
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        toxic_df = (
            stream.filter(is_toxic())
            .select(*CONVERSATION_IDENTITY, "received_at")
            .dropna()
        )
        return {"alerts": toxic_df.writeStream.foreachBatch(self._absorb)}

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        min_exprs = [
            F.min(name).cast("string") for name in ("started_at", "received_at")
        ]
        row_count, *min_timestamps = batch_df.agg(count("*"), *min_exprs).first()
        min_started_at, min_received_at = (
            lit(ts).cast("timestamp_ntz") for ts in min_timestamps
        )
        users = batch_df.select("user_hash").distinct()
        users = broadcast(users) if row_count <= MAX_BROADCAST_ROWS else users

        def read_incidents_since(cutoff: Column) -> DataFrame:
            recent_incidents = self._incidents.read().filter(
                col("day") >= cutoff.cast("date")
            )
            return recent_incidents.join(users, "user_hash", "left_semi")

        dedup_keys = list(CONVERSATION_IDENTITY)
        batch_incidents = batch_df.groupBy(dedup_keys).agg(
            F.min("received_at").alias("incident_at")
        )
        new_incidents = batch_incidents.join(
            read_incidents_since(min_started_at), dedup_keys, "left_anti"
        )
        partition_date = greatest("started_at", "incident_at").cast("date")
        self._incidents.append(
            batch_id, new_incidents.withColumn("day", partition_date)
        )

        lookback_incidents = read_incidents_since(min_received_at - lit(self._period))
        should_alert = (col("alert_at") >= min_received_at) & (
            col("incident_count") >= self._threshold
        )
        self._alerts.append(
            batch_id,
            recent_incident_counts(lookback_incidents, self._period).filter(
                should_alert
            ),
        )


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the latest (largest) count per user and timestamp, since a timestamp can span batches."""
    grouped_alerts = alerts.groupBy("user_hash", "alert_at")
    return grouped_alerts.agg(F.max("incident_count").alias("incident_count"))

"""Conversions of timestamp_ntz columns that do not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, trunc

_MICROSECOND = timedelta(microseconds=1)


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of a timestamp_ntz's fixed-duration bucket, counted from the Unix epoch."""
    return floor(_epoch_micros(timestamp) / (duration // _MICROSECOND))


def month_start(timestamp: Column) -> Column:
    """Return the first day of a timestamp_ntz's calendar month."""
    return trunc(timestamp.cast("date"), "month")


def _epoch_micros(timestamp: Column) -> Column:
    since_epoch = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (since_epoch.cast("decimal(18, 6)") * 1_000_000).cast("long")

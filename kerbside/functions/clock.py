"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

Meters log local time without a time zone. Spark's ``unix_timestamp``, ``date_trunc`` and ``timestampdiff`` use the
session time zone and shift timestamps that fall in its daylight-saving gap; these functions do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(F.expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    return F.expr(_EPOCH) + seconds * F.expr("INTERVAL 1 SECOND")


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(epoch_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column, period_seconds: int) -> Column:
    return from_epoch_seconds(period_number(timestamp, period_seconds) * period_seconds)


def year_month(timestamp: Column | str) -> Column:
    """Return the month as a ``yyyyMM`` integer such as 201307, the partition key of the incremental tables."""
    return F.year(timestamp) * 100 + F.month(timestamp)

"""Arithmetic on timezone-naive timestamps that represent UTC.

Spark's ``unix_timestamp``, ``timestampdiff`` and ``date_trunc`` use the session time zone, and shift timestamps
that fall into its daylight-saving gap. These expressions avoid that by staying in ``timestamp_ntz``.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18, 6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return F.floor(_seconds_between(_epoch(), timestamp)).cast("bigint")


def from_epoch_millis(millis: Column) -> Column:
    """Convert milliseconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("MILLISECOND", millis, _epoch())


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return F.floor(_seconds_between(start, end) * 1000).cast("bigint")


def is_within(timestamp_col: str, start: datetime, end: datetime) -> Column:
    """Check whether ``timestamp_col`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    lower_bound, upper_bound = (
        F.lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    return (F.col(timestamp_col) >= lower_bound) & (F.col(timestamp_col) < upper_bound)


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(timestamp)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), day_of(timestamp).cast("timestamp_ntz")
    )


def infer_time_unit(epoch_value: Column) -> Column:
    """Infer the unit of an epoch value, which varies by producer.

    Returns ``seconds`` for 10 digits, ``milliseconds`` for 13 digits and ``unusable`` otherwise.
    """
    return (
        F.when(epoch_value.between(10**9, 10**10 - 1), "seconds")
        .when(epoch_value.between(10**12, 10**13 - 1), "milliseconds")
        .otherwise("unusable")
    )


def parse_event_time(epoch_value: Column) -> Column:
    """Convert an epoch value to a timestamp using ``infer_time_unit``; null if the value is unusable."""
    unit = infer_time_unit(epoch_value)
    return from_epoch_millis(
        F.when(unit == "seconds", epoch_value * 1000).when(
            unit == "milliseconds", epoch_value
        )
    )

"""Time conversions. Naive timestamps are UTC up to silver and local wall-clock time in gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake import settings

_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds_to_utc(col: Column | str) -> Column:
    """Unix epoch seconds to a naive UTC timestamp (NULL stays NULL); needs a UTC session."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col).cast("timestamp_ntz")


def iso_instant(col: Column | str) -> Column:
    """ISO-8601 text with an offset to an instant; NULL for any other text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_ISO_INSTANT), F.try_to_timestamp(c))


def iso_to_utc(col: Column | str) -> Column:
    """ISO-8601 text with an offset to a naive UTC timestamp, microseconds kept.

    Text that is not such an instant, one without an offset included, fails the job whatever
    the session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    wrong = F.raise_error(F.concat(F.lit("not an ISO-8601 time with an offset: "), c)).cast("timestamp")
    return F.when(c.isNotNull(), F.coalesce(iso_instant(c), wrong)).cast("timestamp_ntz")


def to_local(col: Column | str, zone: str = settings.LOCAL_ZONE) -> Column:
    """Naive UTC to naive wall-clock time in `zone`, daylight saving included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c)


def instant_to_local(value: dt.datetime, zone: str = settings.LOCAL_ZONE) -> Column:
    """A naive-UTC Python instant as a naive local-time literal."""
    return to_local(F.lit(value).cast("timestamp_ntz"), zone)


def micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a naive timestamp (no time-zone dependence)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), c)


def ntz_literal(value: dt.datetime | str) -> Column:
    """A naive timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None)).cast("timestamp_ntz")


def utc_date(col: Column | str) -> Column:
    """Calendar date of a naive timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def hours_in_local_day(date_col: Column | str, zone: str = settings.LOCAL_ZONE) -> Column:
    """Length in hours of a local calendar day (23, 24 or 25 around daylight-saving changes)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    start = F.to_utc_timestamp(d.cast("timestamp"), zone)
    end = F.to_utc_timestamp(F.date_add(d, 1).cast("timestamp"), zone)
    return (F.timestamp_diff("HOUR", start, end)).cast("int")


def as_naive_utc(value: dt.datetime) -> dt.datetime:
    """Normalise a Python datetime to naive UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value

"""Time expressions.  Bucketing is done on epoch microseconds, so minute, hour and
date boundaries are UTC whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTE_US = 60 * 1_000_000
_HOUR_US = 60 * _MINUTE_US
_DAY_US = 24 * _HOUR_US
_OFFSET = r"\s*(Z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?)?\s*$"
_INSTANT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?" + _OFFSET
# The basic form has no separators; Spark reads only the extended one.
_BASIC_INSTANT = r"^\s*\d{8}T\d{4}(\d{2}([.,]\d+)?)?" + _OFFSET
_NO_SECONDS = r"([T ]\d{2}:\d{2}):?(?![:\d])"
_BASIC_PARTS = r"^\s*(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(?:(\d{2}))?"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def as_timestamp(value) -> Column:
    """A timestamp literal from a ``datetime`` (naive means UTC) or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = (value - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def _floor_to(ts: Column, unit_us: int) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def minute_of(ts: Column) -> Column:
    """The instant truncated to its UTC minute."""
    return _floor_to(ts, _MINUTE_US)


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return _floor_to(ts, _HOUR_US)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def month_of(ts: Column) -> Column:
    """First day of the month of a wall-clock timestamp."""
    return F.trunc(ts.cast("date"), "month")


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds, truncated."""
    return F.unix_millis(ts)


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with fractions."""
    return micros_between(later, earlier) / F.lit(1_000_000.0)


def format_iso(ts: Column) -> Column:
    """ISO-8601 text with microseconds and a UTC offset."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def parse_iso(text: Column) -> Column:
    """ISO-8601 date and time (basic or extended form, any offset, fraction optional) to an instant; NULL if it does not parse.

    A time or a date alone is no instant, so neither is completed from the current day.
    """
    extended = F.regexp_replace(text, _BASIC_PARTS, "$1-$2-$3T$4:$5:$6")
    form = F.when(text.rlike(_INSTANT), text).when(text.rlike(_BASIC_INSTANT), extended)
    form = F.regexp_replace(form, _NO_SECONDS, "$1:00")                          # Spark wants them
    return F.translate(form, ",", ".").try_cast("timestamp")

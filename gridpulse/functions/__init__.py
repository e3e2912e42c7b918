"""Column expressions shared by the operators; all are built-in Spark SQL functions."""
from gridpulse.functions.time import (
    as_timestamp, epoch_ms, format_iso, micros_between, minute_of, month_of, parse_iso, seconds_between,
    utc_date, utc_hour,
)

__all__ = [
    "as_timestamp", "epoch_ms", "format_iso",
    "micros_between", "minute_of", "month_of", "parse_iso", "seconds_between",
    "utc_date", "utc_hour",
]

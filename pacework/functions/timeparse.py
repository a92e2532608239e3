"""Timestamp and date expressions used by the normalizers and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_local_ts(col: Column | str) -> Column:
    """Vendor timestamp text ('2024-01-05 10:00:00', or with 'T') -> timestamp_ntz.

    Empty or unparseable text gives NULL.
    """
    return _c(col).try_cast("timestamp_ntz")


def epoch_ms_to_ts(col: Column | str) -> Column:
    """Epoch milliseconds (double) -> UTC timestamp_ntz; 0 and NULL give NULL."""
    c = _c(col)
    ms = F.when(c == 0, F.lit(None)).otherwise(F.round(c, 0)).cast("long")
    return F.timestamp_millis(ms).cast("timestamp_ntz")


def date_prefix(col: Column | str) -> Column:
    """First ten characters of date text as a date; NULL when not a date."""
    return F.substring(_c(col), 1, 10).try_cast("date")


def week_start(col: Column | str) -> Column:
    """Monday on or before the local date of a timestamp or date."""
    return F.trunc(F.to_date(_c(col)), "week")


def midnight_days_before(as_of, days: int) -> Column:
    """Midnight (timestamp_ntz) of ``as_of - days``."""
    return F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp_ntz")

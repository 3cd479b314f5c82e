"""Time-range arguments and predicates.

Readings carry ``timestamp_ntz`` wall-clock times.  Range bounds are turned
into ``timestamp_ntz`` literals from their ISO text, never through a Python
``datetime`` (which PySpark would shift by the local time zone).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default report range of the monthly reports: one year plus its closing instant.
DEFAULT_FROM = "2025-01-01 00:00:00"
DEFAULT_TO = "2026-01-01 00:00:00"


def as_timestamp(value) -> dt.datetime:
    """Parse a bound given as ``datetime``, ``date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a bound."""
    text = as_timestamp(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def checked_range(from_ts, to_ts) -> tuple[dt.datetime, dt.datetime]:
    """Parse both bounds and refuse a reversed range."""
    lo, hi = as_timestamp(from_ts), as_timestamp(to_ts)
    if lo > hi:
        raise ValueError(f"from_ts {lo} is after to_ts {hi}")
    return lo, hi


def closed_range(column: str, from_ts, to_ts) -> Column:
    """``from_ts <= column <= to_ts``; pushes down to the Parquet scan."""
    lo, hi = checked_range(from_ts, to_ts)
    c = F.col(column)
    return (c >= ts_literal(lo)) & (c <= ts_literal(hi))


def year_span(column: str, first_year: int, last_year: int) -> Column:
    """Rows whose time lies in the calendar years ``first_year..last_year``.

    Written as a half-open timestamp range instead of ``year(c) between``
    so that the predicate reaches the Parquet scan.
    """
    c = F.col(column)
    start = ts_literal(dt.datetime(first_year, 1, 1))
    end = ts_literal(dt.datetime(last_year + 1, 1, 1))
    return (c >= start) & (c < end)

"""Date helpers: parsing, clamped day arithmetic and month buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Accept 'yyyy-MM-dd' text (surrounding spaces allowed) or a date."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value.strip())


def parse_date(col: Column | str) -> Column:
    """Trimmed 'yyyy-MM-dd' text to a date; malformed text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.trim(c), "yyyy-MM-dd")


def format_date(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def add_days(col: Column | str, days: int, cap: Column | None = None) -> Column:
    """``col + days``, clamped to ``cap`` (for instance today) when one is given."""
    c = F.col(col) if isinstance(col, str) else col
    shifted = F.date_add(c, days)
    return shifted if cap is None else F.least(shifted, cap)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def in_closed_range(col: Column | str, lo: dt.date | None, hi: dt.date | None) -> Column:
    """lo <= col <= hi with NULL bounds meaning unbounded; with both NULL, NULL dates count too."""
    c = F.col(col) if isinstance(col, str) else col
    if lo is None and hi is None:
        return F.lit(True)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def wall_clock(value: dt.datetime) -> Column:
    """A timestamp_ntz literal: the same wall-clock time whatever the session or process time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

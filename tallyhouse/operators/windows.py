"""Load windows: a closed date range cut into consecutive windows of ``n`` days.

The first window is [lo, lo+n] (n+1 days), window k >= 1 is
[lo+k*n+1, lo+(k+1)*n]; every end is capped at hi. The windows cover the
range exactly once. Rows are tagged with their window by arithmetic on the
date, so counting per window is one group-by, never one query per window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def window_count(lo: dt.date, hi: dt.date, n: int) -> int:
    if n < 1:
        raise ValueError("window size must be at least 1 day")
    if lo > hi:
        return 0
    span = (hi - lo).days
    return max(1, -(-span // n))


def window_bounds(lo: dt.date, hi: dt.date, n: int) -> list[tuple[int, dt.date, dt.date]]:
    """(index, start, end) of every window, computed on the driver (one entry per window)."""
    out = []
    for k in range(window_count(lo, hi, n)):
        start = lo if k == 0 else lo + dt.timedelta(days=k * n + 1)
        end = min(lo + dt.timedelta(days=(k + 1) * n), hi)
        out.append((k, start, end))
    return out


def windows_frame(spark: SparkSession, lo: dt.date, hi: dt.date, n: int) -> DataFrame:
    """The windows as a small DataFrame: window_index, window_start, window_end."""
    count = window_count(lo, hi, n)
    k = F.col("window_index")
    start = F.when(k == 0, F.lit(lo)).otherwise(F.date_add(F.lit(lo), (k * n + 1).cast("int")))
    end = F.least(F.date_add(F.lit(lo), ((k + 1) * n).cast("int")), F.lit(hi))
    return (
        spark.range(count)
        .select(F.col("id").cast("int").alias("window_index"))
        .select("window_index", start.alias("window_start"), end.alias("window_end"))
    )


def window_index(col: Column | str, lo: dt.date, hi: dt.date, n: int) -> Column:
    """Index of the window holding the date, NULL outside [lo, hi] or for NULL dates."""
    c = F.col(col) if isinstance(col, str) else col
    k = F.floor(F.greatest(F.datediff(c, F.lit(lo)) - 1, F.lit(0)) / F.lit(n)).cast("int")
    return F.when(c.between(F.lit(lo), F.lit(hi)), k)


def count_per_window(df: DataFrame, col: str, lo: dt.date, hi: dt.date, n: int, name: str = "rows") -> DataFrame:
    """Rows per window index (windows without rows are absent here)."""
    tagged = df.select(window_index(col, lo, hi, n).alias("window_index")).where(F.col("window_index").isNotNull())
    return tagged.groupBy("window_index").agg(F.count(F.lit(1)).alias(name))

"""Casting a table to the warehouse's column types.

Two policies:

- ``native`` keeps every type as the source has it.
- ``compat`` is the older warehouse's layout: money (double or float) as
  decimal(8,2) rounded half away from zero, timestamps as
  'yyyy-MM-dd HH:mm:ss' text; ids, counts, dates and text unchanged.

``overrides`` maps a column name to a Spark type (or DDL type string) and
wins over the policy. Casts are built from ``df.schema`` in one ``select``;
under ANSI mode a value that does not fit fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import MONEY

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
POLICIES = ("native", "compat")


def _compat(col: str, dtype: T.DataType) -> Column:
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.cast(MONEY)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c


def conform_types(df: DataFrame, policy: str = "native", overrides: dict[str, T.DataType | str] | None = None) -> DataFrame:
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    overrides = overrides or {}
    cols = []
    for f in df.schema.fields:
        if f.name in overrides:
            cols.append(F.col(f.name).cast(overrides[f.name]).alias(f.name))
        elif policy == "compat":
            cols.append(_compat(f.name, f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def null_default(col: Column | str, default) -> Column:
    """The column, or ``default`` where it is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(default))

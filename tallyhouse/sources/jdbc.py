"""Relational sources over JDBC, read whole or in parallel ranges of a split column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

PUSHDOWN = {"pushDownPredicate": "true", "pushDownAggregate": "true", "pushDownLimit": "true"}


def jdbc_scan(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None) -> DataFrame:
    """Every row and column of a relational table, in one task.

    Filters, counts and limits on the result are sent to the database
    (``pushDownAggregate``), so a reconciliation count does not move rows.
    """
    return spark.read.jdbc(url, table, properties={**PUSHDOWN, **dict(props or {})})


def jdbc_bounds(spark: SparkSession, url: str, table: str, split_col: str, props: dict[str, str] | None = None):
    """min and max of the split column, computed by the database itself."""
    q = f"SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}"
    row = spark.read.format("jdbc").options(url=url, query=q, **dict(props or {})).load().first()
    return row[0], row[1]


def jdbc_split_scan(
    spark: SparkSession, url: str, table: str, split_col: str, n: int, props: dict[str, str] | None = None
) -> DataFrame:
    """The table read by ``n`` parallel range queries on ``split_col``.

    Spark's JDBC source sends rows whose key is NULL or below the lower bound
    to the first range and rows above the upper bound to the last, so every
    row arrives exactly once whatever ``n`` is.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    lo, hi = jdbc_bounds(spark, url, table, split_col, props)
    if lo is None:
        return jdbc_scan(spark, url, table, props)
    first, end = split_bounds(lo, hi)
    options = {**PUSHDOWN, **dict(props or {}), "partitionColumn": split_col, "lowerBound": first, "upperBound": end}
    return spark.read.format("jdbc").options(url=url, dbtable=table, numPartitions=n, **options).load()


def split_bounds(lo, hi) -> tuple[str, str]:
    """The smallest key and one just past the largest, as Spark's JDBC options take them: numbers, dates or timestamps."""
    if isinstance(lo, dt.date):  # datetimes are dates too
        return str(lo), str(hi + dt.timedelta(days=1))
    return str(int(lo)), str(int(hi) + 1)


def range_split_scan(df: DataFrame, split_col: str, n: int) -> DataFrame:
    """A table of files dealt out as ``n`` ranges of ``split_col``, of about equal size.

    The files are scanned for their rows once, however many ranges there are.
    The column can have any type that sorts; NULL keys go to the first range.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.repartitionByRange(n, split_col)

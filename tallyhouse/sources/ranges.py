"""Reading a source table in ranges of its split column.

Ranges are planned from the column's least and greatest value, for whole
numbers and dates alike. A relational source does its own work: it computes
the bounds, answers one query per range in parallel, and counts its rows
itself. Tables of files offer the same three operations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.jdbc import jdbc_bounds

#: Rows without a split value.
NO_KEY = -1


@dataclass(frozen=True)
class KeyRange:
    """The values from ``first`` to ``last``, both included."""

    number: int
    first: int | dt.date
    last: int | dt.date

    def sql(self, column: str) -> str:
        quoted = [f"DATE '{v}'" if isinstance(v, dt.date) else str(v) for v in (self.first, self.last)]
        return f"{column} BETWEEN {quoted[0]} AND {quoted[1]}"


def split_ranges(lo, hi, n: int) -> list[KeyRange]:
    """[lo, hi] in ``n`` ranges of about equal width: value v is in range floor((v - lo) * n / (hi - lo + 1)).

    Ranges that no value falls in are left out; without bounds there are none.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if lo is None:
        return []
    step = dt.timedelta(days=1) if isinstance(lo, dt.date) else 1
    width = (hi - lo) // step + 1
    firsts = [-(-k * width // n) for k in range(n + 1)]
    return [KeyRange(k, lo + a * step, lo + (b - 1) * step) for k, (a, b) in enumerate(zip(firsts, firsts[1:])) if a < b]


def range_number(column: str | None, ranges: list[KeyRange]) -> Column:
    """The range each row falls in; NO_KEY for NULL, and 0 for every row when there is no split column."""
    if column is None:
        return F.lit(0)
    number = F.when(F.col(column).isNull(), NO_KEY)
    for r in ranges:
        number = number.when(F.col(column) <= F.lit(r.last), r.number)
    return number


class FileSource:
    """Tables of files, each given by a function of its name."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.table = read

    def bounds(self, table: str, column: str):
        return tuple(self.table(table).agg(F.min(column), F.max(column)).first())

    def read(self, table: str, column: str | None, ranges: list[KeyRange]) -> DataFrame:
        return self.table(table)

    def counts(self, table: str, column: str | None, ranges: list[KeyRange]) -> DataFrame:
        """(range_no, first_value, last_value, source_rows) of the ranges that have rows."""
        value = F.lit(None) if column is None else F.col(column)
        keys = self.table(table).select(range_number(column, ranges).alias("range_no"), value.alias("value"))
        return keys.groupBy("range_no").agg(*(f("value").cast("string").alias(c) for f, c in ((F.min, "first_value"), (F.max, "last_value"))), F.count(F.lit(1)).alias("source_rows"))


class JdbcSource:
    """Tables of a relational database; credentials go into ``props`` when it is made."""

    def __init__(self, spark: SparkSession, url: str, props: dict[str, str] | None = None):
        self.spark, self.url, self.props = spark, url, dict(props or {})

    def bounds(self, table: str, column: str):
        return jdbc_bounds(self.spark, self.url, table, column, self.props)

    def read(self, table: str, column: str | None, ranges: list[KeyRange]) -> DataFrame:
        """One task and one query per range, and one for the rows without a key."""
        if column is None:
            return self.spark.read.jdbc(self.url, table, properties=self.props)
        return self.spark.read.jdbc(self.url, table, predicates=[f"{column} IS NULL", *(r.sql(column) for r in ranges)], properties=self.props)

    def counts(self, table: str, column: str | None, ranges: list[KeyRange]) -> DataFrame:
        """The same as for files, as a query that the database answers: only the counts leave it."""
        return self.spark.read.format("jdbc").options(url=self.url, query=range_count_sql(table, column, ranges), **self.props).load()


def range_count_sql(table: str, column: str | None, ranges: list[KeyRange]) -> str:
    """SQL for the rows, least and greatest value of each range."""
    if column is None:
        return f"SELECT 0 AS range_no, CAST(NULL AS CHAR(10)) AS first_value, CAST(NULL AS CHAR(10)) AS last_value, COUNT(*) AS source_rows FROM {table} HAVING COUNT(*) > 0"
    cases = " ".join(f"WHEN {r.sql(column)} THEN {r.number}" for r in ranges)
    number = f"CASE WHEN {column} IS NULL THEN {NO_KEY} {cases} END"
    return (
        f"SELECT range_no, CAST(MIN(v) AS CHAR(20)) AS first_value, CAST(MAX(v) AS CHAR(20)) AS last_value, COUNT(*) AS source_rows "
        f"FROM (SELECT {number} AS range_no, {column} AS v FROM {table}) keyed GROUP BY range_no"
    )

"""Extraction of the manifest's tables into staging text, in ranges that are each validated."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.plans.loads import DEFAULT_MANIFEST, LoadValidationError, TableSpec
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.session import new_run_dir
from tallyhouse.sources.delimited import read_delimited, stage_delimited
from tallyhouse.sources.ranges import FileSource, JdbcSource, range_number, split_ranges
from tallyhouse.sources.tables import SourceTables

RANGE = "_range"
RESULT = "table_name string, split_column string, range_no int, first_value string, last_value string, source_rows long, staged_rows long, matches boolean"


def extract_table(spark: SparkSession, source: FileSource | JdbcSource, spec: TableSpec, path: str, n: int) -> list[tuple]:
    """Stage one table as \\x01-delimited text under ``path``, a folder per range, and count both sides.

    The source is read once, whatever the number of ranges. The staged copy
    replaces an earlier one.
    """
    ranges = split_ranges(*source.bounds(spec.source, spec.split_col), n) if spec.split_col else []
    rows = source.read(spec.source, spec.split_col, ranges)
    stage_delimited(rows.withColumn(RANGE, range_number(spec.split_col, ranges)), path, RANGE)
    staged = read_delimited(spark, path, T.StructType([*rows.schema.fields, T.StructField(RANGE, T.IntegerType())]))
    counts = {r[RANGE]: r["count"] for r in staged.groupBy(RANGE).count().collect()}
    found = {r["range_no"]: r for r in source.counts(spec.source, spec.split_col, ranges).collect()}
    results = []
    for number in sorted({*found, *counts}):
        first, last, there = (found[number][c] for c in ("first_value", "last_value", "source_rows")) if number in found else (None, None, 0)
        results.append((spec.source, spec.split_col, number, first, last, there, counts.get(number, 0), there == counts.get(number, 0)))
    return results


def extract_tables(spark: SparkSession, source: FileSource | JdbcSource, staging_root: str, specs: Iterable[TableSpec] = DEFAULT_MANIFEST, n: int = 4) -> DataFrame:
    """Stage every table of the manifest in ``n`` ranges of its split column; one row per range that has rows.

    Raises LoadValidationError, naming the ranges, when any of them was not
    staged with as many rows as the source counts.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:  # the tables' jobs run side by side
        results = [r for rows in pool.map(lambda spec: extract_table(spark, source, spec, f"{staging_root.rstrip('/')}/{spec.target}", n), specs) for r in rows]
    wrong = [f"{r[0]} range {r[2]}: {r[5]} rows, {r[6]} staged" for r in results if not r[-1]]
    if wrong:
        raise LoadValidationError("; ".join(wrong))
    return spark.createDataFrame(results, RESULT)


def extract_manifest_tables_job(spark: SparkSession, source_dir: str, staging_root: str | None = None) -> DataFrame:
    return extract_tables(spark, FileSource(SourceTables(spark, source_dir).table), staging_root or new_run_dir(spark, "extract"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), checked by the tests


def _ranges_sql(table: str, column: str | None) -> str:
    if column is None:
        return f"SELECT '{table}', NULL, 0, NULL, NULL, COUNT(*), COUNT(*), true FROM {table} HAVING COUNT(*) > 0"
    return f"""
SELECT '{table}', '{column}', r, CAST(MIN(v) AS VARCHAR), CAST(MAX(v) AS VARCHAR), COUNT(*), COUNT(*), true FROM (
  SELECT {column} AS v, COALESCE(CAST(FLOOR(({column} - lo) * 4 / (hi - lo + 1)) AS INT), -1) AS r
  FROM {table}, (SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table})) GROUP BY r"""


EXTRACT_MANIFEST_TABLES_SQL = " UNION ALL ".join(_ranges_sql(s.source, s.split_col) for s in DEFAULT_MANIFEST if s.source in SOURCE_TABLES)

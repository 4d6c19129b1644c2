"""Extraction in ranges, differing rows, kept versions, merged files and stacked snapshots."""

import datetime as dt
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tallyhouse.plans import extract, restatement, sales_fact
from tallyhouse.plans.loads import LoadValidationError, TableSpec
from tallyhouse.session import new_run_dir
from tallyhouse.sinks.history import read_history, take_in
from tallyhouse.sources.ranges import FileSource, range_count_sql, split_ranges
from tallyhouse.sources.tables import SourceTables

D = dt.date


@pytest.mark.parametrize("lo,hi,n", [(1, 1, 4), (1, 3, 4), (-7, 92, 4), (0, 10**15, 7), (D(2016, 1, 1), D(2018, 12, 31), 4)])
def test_ranges_follow_their_formula_and_leave_no_gap(lo, hi, n):
    ranges = split_ranges(lo, hi, n)
    one = dt.timedelta(days=1) if isinstance(lo, dt.date) else 1
    assert (ranges[0].first, ranges[-1].last) == (lo, hi)
    assert all(a.last + one == b.first for a, b in zip(ranges, ranges[1:]))
    for r in ranges:
        for v in (r.first, r.last):
            assert (v - lo) // one * n // ((hi - lo) // one + 1) == r.number


def test_ranges_without_rows_or_number():
    assert split_ranges(None, None, 4) == []
    with pytest.raises(ValueError):
        split_ranges(1, 2, 0)


@pytest.mark.parametrize("table,column", [("order_detail", "trans_date"), ("employee", "employee_id"), ("products", None)])
def test_a_database_counts_ranges_as_spark_does(spark, odd, table, column):
    source = FileSource(SourceTables(spark, odd).table)
    ranges = split_ranges(*source.bounds(table, column), 4) if column else []
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{odd}/{table}.parquet')")
    want = con.execute(range_count_sql(table, column, ranges)).fetchall()
    assert sorted(map(tuple, source.counts(table, column, ranges).collect())) == sorted(want)


def test_one_range_with_other_counts_fails_the_extraction(spark):
    rows = spark.range(1, 9).withColumnRenamed("id", "k")

    class LosesARow(FileSource):
        def read(self, table, column, ranges):
            return rows.where("k <> 5")

    with pytest.raises(LoadValidationError, match="t range 2: 2 rows, 1 staged"):
        extract.extract_tables(spark, LosesARow(lambda _: rows), new_run_dir(spark, "extract-test"), [TableSpec("t", "t", split_col="k")])


def test_history_keeps_versions_and_ignores_repeated_extracts(spark):
    path = new_run_dir(spark, "history-test")
    extract_of = lambda *rows: spark.createDataFrame(rows, "k long, name string, city string")
    days = [
        (D(2020, 1, 1), extract_of((1, "Ann", "x"), (2, None, "y"), (3, "Cy", "z"))),
        (D(2020, 1, 5), extract_of((1, "Ann", None), (2, None, "y"))),
        (D(2020, 1, 9), extract_of((1, "Ann", "x"), (3, "Cy", "z"), (2, None, "y"))),
    ]
    for day, rows in days:
        take_in(rows, path, "k", day)
    want = {
        (1, "Ann", "x", D(2020, 1, 1), D(2020, 1, 4)),
        (1, "Ann", None, D(2020, 1, 5), D(2020, 1, 8)),
        (1, "Ann", "x", D(2020, 1, 9), None),
        (2, None, "y", D(2020, 1, 1), None),
        (3, "Cy", "z", D(2020, 1, 1), D(2020, 1, 4)),
        (3, "Cy", "z", D(2020, 1, 9), None),
    }
    history = lambda: {tuple(r) for r in read_history(spark, path, days[0][1].schema).collect()}
    assert history() == want
    take_in(days[-1][1], path, "k", D(2020, 1, 9))  # the same extract, taken in twice
    take_in(days[-1][1], path, "k", D(2020, 1, 10))  # unchanged the day after
    assert history() == want
    with pytest.raises(ValueError):
        take_in(days[0][1], path, "k", D(2020, 1, 2))


@pytest.fixture
def small_files(spark):
    """A table with several files in some partitions, one of them for rows without a day."""
    path = new_run_dir(spark, "files-test")
    rows = spark.range(100).select("id", F.when(F.col("id") % 10 != 0, F.date_add(F.lit(D(2020, 1, 1)), (F.col("id") % 10).cast("int"))).alias("day"))
    for part in (rows.where("id < 50"), rows.where("id >= 50 and id % 10 < 5"), rows.where("id = 7")):
        part.coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    return path, rows.unionByName(rows.where("id = 7")).where("id < 50 or id % 10 < 5 or id = 7")


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/day=*/*.parquet")}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_sales_fact_keeps_every_line(spark, request, folder):
    source_dir, path = request.getfixturevalue(folder), new_run_dir(spark, "fact-test")
    for _ in range(2):
        assert_same_rows(sales_fact.publish_sales_fact_job(spark, source_dir, path), source_dir, sales_fact.PUBLISH_SALES_FACT_SQL)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_restatement_matches_sql(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(restatement.commission_restatement_job(spark, source_dir), source_dir, restatement.COMMISSION_RESTATEMENT_SQL)

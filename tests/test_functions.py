import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.functions.dates import add_days, format_date, in_closed_range, month_start, parse_date, wall_clock
from tallyhouse.functions.status import canonical_status


def test_parse_and_format_dates(spark):
    df = spark.createDataFrame([(" 2017-02-27 ",), ("2017-13-01",), (None,)], "s string")
    got = [tuple(r) for r in df.select(parse_date("s").alias("d")).select("d", format_date("d")).collect()]
    assert got == [(dt.date(2017, 2, 27), "2017-02-27"), (None, None), (None, None)]


def test_add_days_with_cap_and_month_start(spark):
    df = spark.createDataFrame([(dt.date(2017, 2, 27),)], "d date")
    r = df.select(
        add_days("d", 3).alias("a"), add_days("d", 3, F.lit(dt.date(2017, 2, 28))).alias("b"), month_start("d").alias("m")
    ).first()
    assert (r.a, r.b, r.m) == (dt.date(2017, 3, 2), dt.date(2017, 2, 28), dt.date(2017, 2, 1))


def test_closed_range_bounds(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1),), (dt.date(2020, 1, 5),), (None,)], "d date")

    def count(lo, hi):
        return df.where(in_closed_range("d", lo, hi)).count()

    assert count(dt.date(2020, 1, 1), dt.date(2020, 1, 5)) == 2
    assert count(None, dt.date(2020, 1, 1)) == 1
    assert count(dt.date(2020, 1, 2), None) == 1
    assert count(None, None) == 3


def test_status_and_wall_clock(spark):
    df = spark.createDataFrame([(" complete",), ("On_hold ",), ("lost",), (None,)], "s string")
    assert [r[0] for r in df.select(canonical_status("s")).collect()] == ["COMPLETE", "ON_HOLD", "UNKNOWN", "UNKNOWN"]
    ts = spark.range(1).select(wall_clock(dt.datetime(2018, 7, 1, 0, 0, 1)).alias("t")).first().t
    assert ts == dt.datetime(2018, 7, 1, 0, 0, 1)

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.functions.dates import wall_clock
from tallyhouse.schemas import ORDER_DETAIL
from tallyhouse.sources.tables import SourceTables
from tallyhouse.streaming.daily_sales import daily_sales_until_caught_up
from tallyhouse.streaming.ingest import ingest_until_caught_up
from tallyhouse.streaming.status_changes import status_changes_until_caught_up


def _land(src, landing, cuts):
    """Write the rows between consecutive cut times as one landed file each, oldest first."""
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        src.where((F.col("updated_at") >= wall_clock(lo)) & (F.col("updated_at") < wall_clock(hi))).coalesce(1).write.mode("append").parquet(landing)


CUTS = [dt.datetime(2000, 1, 1), dt.datetime(2016, 9, 1), dt.datetime(2017, 6, 1), dt.datetime(2018, 3, 1), dt.datetime(2100, 1, 1)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_ingest_restart_is_exactly_once(spark, sf0001, tmp_path):
    src = SourceTables(spark, sf0001).order_detail
    landing = str(tmp_path / "landing")
    _land(src, landing, CUTS[:3])
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "ck")
    ingest_until_caught_up(spark, landing, ORDER_DETAIL, target, ckpt, files_per_batch=1)
    ingest_until_caught_up(spark, landing, ORDER_DETAIL, target, ckpt, files_per_batch=1)  # restart with nothing new
    _land(src, landing, CUTS[2:])
    out = ingest_until_caught_up(spark, landing, ORDER_DETAIL, target, ckpt, files_per_batch=1)
    assert _rows(out.select(*src.columns)) == _rows(src)


def test_daily_sales_independent_of_batching(spark, sf0001, tmp_path):
    src = SourceTables(spark, sf0001).order_detail
    landing = str(tmp_path / "landing")
    _land(src, landing, CUTS)
    a = daily_sales_until_caught_up(spark, landing, ORDER_DETAIL, str(tmp_path / "a"), str(tmp_path / "ca"), files_per_batch=1)
    b = daily_sales_until_caught_up(spark, landing, ORDER_DETAIL, str(tmp_path / "b"), str(tmp_path / "cb"))
    assert _rows(a) == _rows(b)
    on_time = F.col("updated_at") < F.to_timestamp_ntz(F.date_add("trans_date", 3))
    late = src.where(F.col("trans_date").isNotNull() & ~on_time).count()
    assert a.agg(F.sum("late_rows")).first()[0] == late


def test_status_changes_match_brute_force(spark, odd, tmp_path):
    src = SourceTables(spark, odd).order_detail
    landing = str(tmp_path / "landing")
    _land(src, landing, CUTS)
    out = status_changes_until_caught_up(spark, landing, ORDER_DETAIL, str(tmp_path / "e"), str(tmp_path / "ck"), files_per_batch=1)
    versions = {}
    for r in src.select("order_item_id", "order_id", "updated_at", "order_status").distinct().collect():
        s = None if r.order_status is None else r.order_status.strip().upper()
        versions.setdefault(r.order_item_id, {})[r.updated_at] = (r.order_id, s)
    want = []
    for item, vs in versions.items():
        prev = None
        for i, at in enumerate(sorted(vs)):
            oid, s = vs[at]
            if i > 0 and s != prev:
                want.append((item, oid, prev, s, at))
            prev = s
    assert _rows(out) == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_status_changes_replayed_batch_emits_the_same(spark, odd, tmp_path):
    from tallyhouse.streaming.status_changes import process_batch, read_events

    src = SourceTables(spark, odd).order_detail
    early, late = src.where("updated_at < '2017-06-01'"), src.where("updated_at >= '2017-06-01'")
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    process_batch(early, 0, f"{one}/events", f"{one}/_state")
    process_batch(late, 1, f"{one}/events", f"{one}/_state")
    process_batch(late, 1, f"{one}/events", f"{one}/_state")  # the same batch again after a restart
    process_batch(src, 0, f"{two}/events", f"{two}/_state")
    assert _rows(read_events(spark, one)) == _rows(read_events(spark, two))


def test_finalised_days_hold_their_final_figures(spark, sf0001, tmp_path):
    from tallyhouse.streaming.daily_sales import finalised_days

    src = SourceTables(spark, sf0001).order_detail
    landing = str(tmp_path / "landing")
    _land(src, landing, CUTS)
    out = str(tmp_path / "o")
    result = daily_sales_until_caught_up(spark, landing, ORDER_DETAIL, out, str(tmp_path / "ck"), files_per_batch=1)
    final = {r.trans_date: (r.sales, r.lines) for r in finalised_days(spark, out).collect()}
    whole = {r.trans_date: (r.sales, r.lines) for r in result.collect()}
    assert final and len(final) == finalised_days(spark, out).select("trans_date").distinct().count()
    assert all(whole[d] == v for d, v in final.items())
    last_arrival = src.agg(F.max("updated_at")).first()[0]
    assert all(d + dt.timedelta(days=3) <= last_arrival.date() + dt.timedelta(days=1) for d in final)


def test_days_with_only_late_rows_are_finalised_once(spark, tmp_path):
    from tallyhouse.streaming.daily_sales import _write_batch, finalised_days

    def batch(*rows):
        return spark.createDataFrame([(dt.date(2020, 1, d), dt.datetime(2020, m, at), x) for d, m, at, x in rows], "trans_date date, updated_at timestamp_ntz, order_item_subtotal double")

    out = str(tmp_path / "o")
    _write_batch(batch((1, 1, 1, 5.0), (9, 1, 10, 7.0)), 0, out)
    _write_batch(batch((2, 1, 11, 3.0), (1, 1, 11, 9.0)), 1, out)  # day 2 has late rows only; day 1 is final already
    for _ in range(2):  # the second time as after a restart
        _write_batch(batch((2, 2, 20, 4.0), (9, 2, 20, 1.0)), 2, out)
    _write_batch(batch(), 3, out)
    got = sorted((r.trans_date.day, float(r.sales), r.lines, r.batch_id) for r in finalised_days(spark, out).collect())
    assert got == [(1, 5.0, 1, 0), (2, 0.0, 0, 1), (9, 7.0, 1, 2)]

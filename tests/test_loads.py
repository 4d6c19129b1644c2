import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import loads
from tallyhouse.plans.loads import LoadValidationError, Warehouse
from tallyhouse.schemas import CUSTOMERS, ORDER_DETAIL
from tallyhouse.sinks import warehouse as wh
from tallyhouse.sources.jdbc import range_split_scan, split_bounds
from tallyhouse.sources.parquet import partition_range_scan
from tallyhouse.sources.tables import SourceTables

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _od(spark, days):
    rows = []
    for i, d in enumerate(days):
        rows.append((i, dt.datetime(2020, 1, 1), 1, "COMPLETE", i, i, 1, 1, 1.0, 1.0, d, dt.datetime(2020, 1, 2)))
    return spark.createDataFrame(rows, ORDER_DETAIL)


def test_range_replace_is_exact_and_leaves_outside_untouched(spark, tmp_path):
    path = str(tmp_path / "t")
    old = _od(spark, [D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 3), D(2020, 1, 4), None])
    wh.load_partitioned(old.unionAll(old), path, "trans_date")
    new = _od(spark, [D(2020, 1, 2), D(2020, 1, 5)])  # the day 01-03 was deleted at the source
    for _ in range(2):  # replacing twice equals replacing once
        stale = wh.replace_partition_range(new, path, "trans_date", D(2020, 1, 2), D(2020, 1, 3))
    back = spark.read.schema(ORDER_DETAIL).parquet(path)
    per_day = {r[0]: r[1] for r in back.groupBy("trans_date").count().collect()}
    assert per_day == {D(2020, 1, 1): 2, D(2020, 1, 2): 1, D(2020, 1, 4): 2, None: 2}
    assert stale == []


def test_partitioned_load_modes(spark, tmp_path):
    path = str(tmp_path / "p")
    df = _od(spark, [D(2020, 1, 1), None, D(2020, 1, 1)])
    wh.load_partitioned(df, path, "trans_date", "replace")
    wh.load_partitioned(df, path, "trans_date", "replace")
    assert spark.read.parquet(path).count() == 3
    wh.load_partitioned(df, path, "trans_date", "append")
    back = spark.read.schema(ORDER_DETAIL).parquet(path)
    assert back.count() == 6 and back.where("trans_date IS NULL").count() == 2
    assert back.columns[-1] == "trans_date"
    with pytest.raises(ValueError):
        wh.load_partitioned(df, path, "trans_date", "upsert")


def test_static_partition_overrides_day(spark, tmp_path):
    path = str(tmp_path / "s")
    wh.load_static_partition(_od(spark, [D(2020, 1, 1), None]), path, "trans_date", D(2021, 5, 5))
    assert {r[0] for r in spark.read.schema(ORDER_DETAIL).parquet(path).select("trans_date").collect()} == {D(2021, 5, 5)}


def test_partition_range_scan_prunes(spark, tmp_path):
    path = str(tmp_path / "r")
    wh.load_partitioned(_od(spark, [D(2020, 1, d) for d in range(1, 10)] + [None]), path, "trans_date")
    df = partition_range_scan(spark, path, "trans_date", D(2020, 1, 3), D(2020, 1, 5), ORDER_DETAIL)
    assert df.count() == 3
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "trans_date" in plan
    assert partition_range_scan(spark, path, "trans_date", D(2020, 1, 5), D(2020, 1, 3), ORDER_DETAIL).count() == 0


def test_split_scan_keeps_every_row(spark, odd):
    od = SourceTables(spark, odd).order_detail.unionAll(_od(spark, [D(2020, 1, 1)]).withColumn("order_id", F.lit(None).cast("long")))
    for n in (1, 3, 16):
        got = range_split_scan(od, "order_id", n)
        assert got.count() == od.count()
        assert got.exceptAll(od).count() == 0 and od.exceptAll(got).count() == 0


def test_backfill_reconciles_each_window(spark, sf0001, tmp_path):
    w = Warehouse(str(tmp_path / "wh"))
    od = SourceTables(spark, sf0001).order_detail
    for _ in range(2):
        res = loads.backfill(od, w, "order_detail", "trans_date", D(2017, 6, 24), D(2017, 8, 29), 7).collect()
    assert len(res) == 10 and all(r.matches for r in res)
    with pytest.raises(ValueError):
        loads.backfill(od, w, "order_detail", "trans_date", D(2017, 6, 24), D(2017, 8, 29), 0)
    assert spark.read.parquet(w.audit_path + "_windows").count() == 20


def test_ingest_manifest_twice_matches(spark, sf0001, tmp_path):
    w = Warehouse(str(tmp_path / "wh"))
    t = SourceTables(spark, sf0001)
    for _ in range(2):
        audit = loads.ingest_tables(spark, t.table, w, loads.DEFAULT_MANIFEST).collect()
    assert len(audit) == 9 and all(r.matches for r in audit)
    modes = {r.table_name: r.load_mode for r in audit}
    assert modes["order_detail"] == "partitioned" and modes["customers"] == "full"
    assert spark.read.parquet(w.audit_path).count() == 18
    ranged = loads.ingest_tables(spark, t.table, w, loads.DEFAULT_MANIFEST, D(2017, 6, 24), D(2017, 6, 30)).collect()
    od = [r for r in ranged if r.table_name == "order_detail"][0]
    assert od.matches and od.source_rows == t.order_detail.where("trans_date BETWEEN '2017-06-24' AND '2017-06-30'").count()


def test_reference_tables_money_is_decimal(spark, odd, tmp_path):
    w = Warehouse(str(tmp_path / "wh"))
    res = loads.full_load_reference_tables(spark, SourceTables(spark, odd).table, w).collect()
    assert len(res) == 7 and all(r.matches for r in res)
    emp = spark.read.parquet(w.path("employee"))
    assert dict(emp.dtypes)["commission_rate"] == "decimal(8,2)"


def test_full_load_customers_twice(spark, odd, tmp_path):
    w = Warehouse(str(tmp_path / "wh"))
    src = SourceTables(spark, odd).customers
    for _ in range(2):
        back = loads.full_load_with_staging(spark, src, "customers", w, CUSTOMERS)
    assert _rows(back) == _rows(src)


def test_incremental_twice_equals_once_and_restart(spark, sf0001, tmp_path):
    od = SourceTables(spark, sf0001).order_detail
    path = str(tmp_path / "inc")
    h = D(2018, 6, 30)
    wh.load_partitioned(od.where(f"trans_date <= '{h}'"), path, "trans_date")
    first = loads.incremental_load(od, path, "trans_date", D(2018, 12, 31), ORDER_DETAIL)
    n1 = spark.read.parquet(path).count()
    second = loads.incremental_load(od, path, "trans_date", D(2018, 12, 31), ORDER_DETAIL)
    assert first[0] == D(2018, 7, 1) and second == (None, None, 0, 0)
    assert spark.read.parquet(path).count() == n1 == od.where("trans_date <= '2018-12-31'").count()
    empty = str(tmp_path / "empty")
    loads.incremental_load(od, empty, "trans_date", D(2017, 1, 31), ORDER_DETAIL)
    assert spark.read.parquet(empty).count() == od.where("trans_date <= '2017-01-31'").count()


def test_range_publish_computes_its_input_once(spark, tmp_path):
    path = str(tmp_path / "m")
    days = "DATE'2020-01-01' + CAST(id % {} AS INT) AS d"
    wh.load_partitioned(spark.range(50).selectExpr("id", days.format(5)), path, "d")
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(x):
        computed.add(1)
        return x

    new = spark.range(30).select(counted("id").alias("id"), F.expr(days.format(3)))
    assert wh.replace_partition_range(new, path, "d", D(2020, 1, 2), D(2020, 1, 4)) == [D(2020, 1, 4)]
    assert computed.value <= 30
    got = {r.d.day: r["count"] for r in spark.read.parquet(path).groupBy("d").count().collect()}
    assert got == {1: 10, 2: 10, 3: 10, 5: 10}


def test_validate_transfer_fails_after_writing(spark, sf0001, tmp_path):
    t = SourceTables(spark, sf0001)
    loads.copy_table(t.customers, str(tmp_path / "c"))
    loads.copy_table(t.order_detail.limit(10), str(tmp_path / "o"))
    out = str(tmp_path / "v")
    with pytest.raises(LoadValidationError):
        loads.validate_transfer(spark, {"customers": (t.customers, str(tmp_path / "c")), "order_detail": (t.order_detail, str(tmp_path / "o"))}, out)
    res = {r.table_name: r.valid for r in spark.read.parquet(out).collect()}
    assert res == {"customers": True, "order_detail": False}


def test_provision_table_shape(spark, sf0001, tmp_path):
    od = SourceTables(spark, sf0001).order_detail
    cols = loads.provision_table(od, "provision_test_table", str(tmp_path / "pt"), "trans_date").collect()
    assert [c.column_name for c in cols][-1] == "trans_date" and cols[-1].is_partition
    assert sum(c.is_partition for c in cols) == 1
    types = {c.column_name: c.data_type for c in cols}
    assert types["order_item_subtotal"] == "decimal(8,2)" and types["trans_date"] == "date"
    assert [c.column_name for c in cols[:-1]] == [c for c in od.columns if c != "trans_date"]


def test_refresh_marts_blocks_on_missing_input(spark, sf0001, tmp_path):
    from tallyhouse.plans.refresh import refresh_marts

    t = SourceTables(spark, sf0001)

    def broken(name):
        if name == "categories":
            return spark.read.schema(t.categories.schema).parquet(str(tmp_path / "does-not-exist"))
        return t.table(name)

    out = refresh_marts(spark, broken, Warehouse(str(tmp_path / "wh")), D(2017, 6, 24), D(2017, 6, 30))
    assert out.count() == 0


@pytest.mark.parametrize("name", ["full_load_reference_tables", "backfill_order_detail"])
def test_load_jobs_match_sql(spark, odd, tmp_path, name):
    from tests.conftest import assert_same_rows

    df = getattr(loads, f"{name}_job")(spark, odd, warehouse_root=str(tmp_path / "wh"))
    assert_same_rows(df, odd, getattr(loads, f"{name.upper()}_SQL"))


def test_copy_table_counts_what_it_writes(spark, odd, tmp_path):
    od = SourceTables(spark, odd).order_detail
    assert loads.copy_table(od, str(tmp_path / "c")) == od.count()
    out = str(tmp_path / "v")
    res = loads.validate_transfer(spark, {"order_detail": (od, str(tmp_path / "c"))}, out, {"order_detail": od.count()})
    assert res.first().valid


def test_conform_types_policies(spark, odd):
    from tallyhouse.functions.conform import conform_types, null_default

    od = SourceTables(spark, odd).order_detail
    native = conform_types(od, "native")
    assert native.dtypes == od.dtypes
    compat = dict(conform_types(od, "compat").dtypes)
    assert compat["order_item_subtotal"] == "decimal(8,2)" and compat["order_date"] == "string"
    assert compat["trans_date"] == "date" and compat["order_id"] == "bigint" and compat["order_item_quantity"] == "int"
    over = dict(conform_types(od, "compat", {"order_id": "string"}).dtypes)
    assert over["order_id"] == "string"
    with pytest.raises(ValueError):
        conform_types(od, "lossy")
    assert spark.createDataFrame([(None,), (2,)], "x int").select(null_default("x", 0)).collect() == [(0,), (2,)]


def test_union_snapshots_keeps_duplicates(spark):
    from tallyhouse.operators.lookups import union_snapshots

    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "v string, id int")
    assert sorted(tuple(r) for r in union_snapshots(a, a, b).collect()) == [(1, "x"), (1, "x"), (1, "x"), (2, "y")]


def test_incremental_refresh_publishes_only_when_loaded(spark, sf0001, tmp_path):
    from tallyhouse.plans.refresh import incremental_refresh

    t = SourceTables(spark, sf0001)
    w = Warehouse(str(tmp_path / "wh"))
    wh.load_partitioned(t.order_detail.where("trans_date <= '2018-12-20'"), w.path("order_detail"), "trans_date")
    first = incremental_refresh(spark, t.table, w, D(2018, 12, 31)).collect()
    assert first and {r.table_name for r in first} == {"order_detail", "commission", "stats"}
    assert all(D(2018, 12, 21) <= r.trans_date <= D(2018, 12, 31) for r in first)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "wh").rglob("*.parquet")}
    for as_of in (D(2018, 12, 31), D(2019, 2, 1)):  # nothing new, whatever the day
        assert incremental_refresh(spark, t.table, w, as_of).count() == 0
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "wh").rglob("*.parquet")}


def test_daily_run_makes_up_for_a_stop_before_the_marts(spark, sf0001, tmp_path, monkeypatch):
    from tallyhouse.plans import refresh

    t = SourceTables(spark, sf0001)
    w = Warehouse(str(tmp_path / "wh"))
    wh.load_partitioned(t.order_detail.where("trans_date <= '2018-12-20'"), w.path("order_detail"), "trans_date")
    old = {p for p in (tmp_path / "wh" / "order_detail").rglob("*.parquet")}

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(refresh, "publish_marts", stopped)
        refresh.incremental_refresh(spark, t.table, w, D(2018, 12, 31))
    rows = refresh.incremental_refresh(spark, t.table, w, D(2018, 12, 31)).collect()
    assert {r.table_name for r in rows} == {"order_detail", "commission", "stats"}
    assert old <= {p for p in (tmp_path / "wh" / "order_detail").rglob("*.parquet")}  # other days keep their files
    assert spark.read.parquet(w.path("order_detail")).count() == t.order_detail.where("trans_date is not null").count()


def test_stopped_first_load_starts_over(spark, sf0001, tmp_path):
    od = SourceTables(spark, sf0001).order_detail
    path = str(tmp_path / "inc")
    loads._journal(spark, path + "_journal", "stopped-run", None, D(2018, 12, 31), "started")
    wh.load_partitioned(od.where("trans_date >= '2018-10-01'"), path, "trans_date")
    loads.incremental_load(od, path, "trans_date", D(2018, 12, 31), ORDER_DETAIL)
    assert spark.read.schema(ORDER_DETAIL).parquet(path).count() == od.where("trans_date is not null").count()


def test_ranged_ingest_writes_window_audit(spark, sf0001, tmp_path):
    w = Warehouse(str(tmp_path / "wh"))
    loads.ingest_tables(spark, SourceTables(spark, sf0001).table, w, loads.DEFAULT_MANIFEST, D(2017, 6, 24), D(2017, 7, 10), 7)
    audit = spark.read.parquet(w.audit_path + "_windows").collect()
    assert len(audit) == 3 and all(r.matches for r in audit)


def test_staged_manifest_entry_and_text_table(spark, odd, tmp_path):
    w = Warehouse(str(tmp_path / "wh"))
    t = SourceTables(spark, odd)
    spec = loads.TableSpec("customers", "customers", staged=True)
    audit = loads.ingest_tables(spark, t.table, w, [spec]).collect()
    assert audit[0].matches
    assert _rows(spark.read.schema(CUSTOMERS).parquet(w.path("customers"))) == _rows(t.customers)
    cols = loads.provision_table(t.employee, "employee_text_table", str(tmp_path / "et"), None, "employee", "delimited").collect()
    assert [c.column_name for c in cols] == ["employee_id", "employee_name", "commission_rate"]
    assert not any(c.is_partition for c in cols) and cols[2].data_type == "decimal(8,2)"
    assert spark.table("employee_text_table").count() == t.employee.count()


def test_incremental_restart_after_a_torn_commit(spark, sf0001, tmp_path):
    od = SourceTables(spark, sf0001).order_detail
    path = str(tmp_path / "inc")
    wh.load_partitioned(od.where("trans_date <= '2018-06-30'"), path, "trans_date")
    # a run for [07-01, 12-31] noted its start, then stopped after committing only the later days
    loads._journal(spark, path + "_journal", "stopped-run", D(2018, 7, 1), D(2018, 12, 31), "started")
    wh.load_partitioned(od.where("trans_date BETWEEN '2018-09-01' AND '2018-12-31'"), path, "trans_date", "append")
    first, last, src_n, tgt_n = loads.incremental_load(od, path, "trans_date", D(2018, 12, 31), ORDER_DETAIL)
    assert first == D(2018, 7, 1) and src_n == tgt_n
    back = spark.read.schema(ORDER_DETAIL).parquet(path).select(*od.columns)
    want = od.where("trans_date <= '2018-12-31'")
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert loads.incremental_load(od, path, "trans_date", D(2018, 12, 31), ORDER_DETAIL) == (None, None, 0, 0)


def test_split_scans_reject_zero_ranges(spark, sf0001):
    from tallyhouse.sources.jdbc import jdbc_split_scan

    with pytest.raises(ValueError):
        jdbc_split_scan(spark, "jdbc:none://unused", "order_detail", "order_id", 0)
    with pytest.raises(ValueError):
        range_split_scan(SourceTables(spark, sf0001).order_detail, "order_id", 0)


def test_split_scan_on_a_date_column(spark, sf0001):
    od = SourceTables(spark, sf0001).order_detail
    got = range_split_scan(od, "trans_date", 5)
    assert got.rdd.getNumPartitions() == 5
    assert got.exceptAll(od).isEmpty() and od.exceptAll(got).isEmpty()


def test_split_bounds_cover_the_last_key():
    assert split_bounds(1, 10) == ("1", "11")
    assert split_bounds(dt.date(2016, 12, 1), dt.date(2016, 12, 31)) == ("2016-12-01", "2017-01-01")
    assert split_bounds(dt.datetime(2016, 1, 1, 5), dt.datetime(2016, 1, 2, 6)) == ("2016-01-01 05:00:00", "2016-01-03 06:00:00")

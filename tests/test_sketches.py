import math

from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.plans import sketches
from tallyhouse.sources.tables import SourceTables


def test_distinct_estimate_within_five_percent(spark, sf001):
    od = SourceTables(spark, sf001).order_detail
    exact = {r[0]: r[1] for r in od.groupBy(month_start("order_date")).agg(F.countDistinct("order_customer_id")).collect()}
    est = {r.month: r.customers_estimate for r in sketches.approx_distinct_customers_by_month(od).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, odd):
    od = SourceTables(spark, odd).order_detail
    got = {r.month: r for r in sketches.approx_order_value_quantiles(od).collect()}
    orders = (
        od.groupBy("order_id")
        .agg(F.sum("order_item_subtotal").alias("v"), F.min("order_date").alias("t"))
        .where("v IS NOT NULL")
        .select(month_start("t").alias("m"), "v")
        .collect()
    )
    per = {}
    for r in orders:
        per.setdefault(r.m, []).append(r.v)
    assert set(per) == set(got)
    for m, vals in per.items():
        vals.sort()
        n = len(vals)
        assert got[m].orders == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) <= 1e-6 * max(1.0, abs(x))]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, odd):
    od = SourceTables(spark, odd).order_detail
    n = od.count()
    exact = {r[0]: r[1] for r in od.groupBy("order_item_product_id").count().collect()}
    got = {r.order_item_product_id: r.lines_estimate for r in sketches.heavy_hitter_products(od).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.001 * n

from pyspark.sql import functions as F

from tallyhouse.plans import baskets
from tallyhouse.sources.tables import SourceTables
from tests.conftest import assert_same_rows


def test_pair_counts_match_full_pair_sql(spark, odd):
    df = baskets.product_pair_counts_job(spark, odd)
    assert_same_rows(df, odd, baskets.PRODUCT_PAIR_COUNTS_SQL)


def test_recommendations_skip_bought_products(spark, sf0001):
    t = SourceTables(spark, sf0001)
    recs = baskets.product_recommendations(t.order_detail, t.customers, t.products, max_iter=3)
    rows = recs.collect()
    per = {}
    for r in rows:
        per.setdefault(r.customer_id, []).append(r)
    assert all(len(v) <= 10 for v in per.values())
    assert all(sorted(x.rank for x in v) == list(range(1, len(v) + 1)) for v in per.values())
    bought = {
        (r[0], r[1])
        for r in t.order_detail.select("order_customer_id", "order_item_product_id").distinct().collect()
    }
    assert not any((r.customer_id, r.product_id) in bought for r in rows)
    known = {r[0] for r in t.products.select("product_id").collect()}
    assert all(r.product_id in known for r in rows)
    assert recs.where(F.col("score").isNull()).count() == 0


def test_recommendations_on_held_out_purchases(spark, sf001):
    import datetime as dt

    t = SourceTables(spark, sf001)
    cut = dt.datetime(2018, 7, 1)
    train = t.order_detail.where(F.col("order_date") < F.lit(cut))
    pairs = ["order_customer_id", "order_item_product_id"]
    owned = train.select(*pairs).distinct()
    later = t.order_detail.where(F.col("order_date") >= F.lit(cut)).select(*pairs).distinct()
    fresh = {tuple(r) for r in later.join(owned, pairs, "left_anti").collect()}
    recs = baskets.product_recommendations(train, t.customers, t.products)
    hits = sum((r.customer_id, r.product_id) in fresh for r in recs.select("customer_id", "product_id").collect())
    # baseline: the ten most popular products each customer has not bought yet
    popular = [r[0] for r in train.groupBy("order_item_product_id").count().orderBy(F.desc("count"), "order_item_product_id").limit(100).collect()]
    own = {}
    for c, p in owned.collect():
        own.setdefault(c, set()).add(p)
    wanted = {}
    for c, p in fresh:
        wanted.setdefault(c, set()).add(p)
    base = 0
    for c, products in wanted.items():
        top = [p for p in popular if p not in own.get(c, set())][:10]
        base += len(set(top) & products)
    assert hits >= 0.9 * base > 0


def test_recommendations_take_ids_beyond_32_bits(spark, sf0001):
    t = SourceTables(spark, sf0001)
    far = 1 << 40
    lines = t.order_detail.withColumn("order_customer_id", F.col("order_customer_id") + far).withColumn("order_item_product_id", F.col("order_item_product_id") + far)
    customers, products = t.customers.withColumn("customer_id", F.col("customer_id") + far), t.products.withColumn("product_id", F.col("product_id") + far)
    recs = baskets.product_recommendations(lines, customers, products, max_iter=2)
    near = baskets.product_recommendations(t.order_detail, t.customers, t.products, max_iter=2)
    assert recs.count() == near.count() > 0
    assert recs.join(customers, "customer_id", "left_anti").count() == recs.join(products, "product_id", "left_anti").count() == 0

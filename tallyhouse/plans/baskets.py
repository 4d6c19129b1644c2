"""Market-basket analysis: frequent product pairs and co-purchase recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import clean_lines
from tallyhouse.operators.ranking import global_positions
from tallyhouse.sources.tables import SourceTables

MIN_SUPPORT = 0.002


def baskets(order_detail: DataFrame) -> DataFrame:
    """Distinct (order_id, product) pairs: a product counts once per order."""
    return order_detail.select("order_id", F.col("order_item_product_id").alias("product")).distinct()


def product_pair_counts(order_detail: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_support`` of all orders.

    A pair can only be frequent if both of its products are (Apriori), so
    baskets are first cut down to frequent products. Candidate pairs are then
    formed only among those, and the pair counts are combined map-side.
    """
    b = baskets(order_detail)
    n_orders = b.select(F.countDistinct("order_id")).scalar()
    threshold = min_support * n_orders
    item_orders = b.groupBy("product").agg(F.count(F.lit(1)).alias("item_orders"))
    frequent = item_orders.where(F.col("item_orders") >= F.lit(threshold))
    kept = b.join(frequent.select("product"), "product")
    a = kept.select("order_id", F.col("product").alias("product_a"))
    c = kept.select("order_id", F.col("product").alias("product_b"))
    pairs = (
        a.join(c, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= F.lit(threshold))
    )
    return pairs.join(frequent.select(F.col("product").alias("product_a"), "item_orders"), "product_a").select(
        "product_a",
        "product_b",
        "orders",
        (F.col("orders") / F.lit(n_orders)).cast("double").alias("support"),
        (F.col("orders") / F.col("item_orders")).cast("double").alias("confidence_ab"),
    )


def int_numbers(table: DataFrame, column: str) -> DataFrame | None:
    """(known, number): a 32-bit number for each id in ``column``; None if every id is one already."""
    lo, hi = table.agg(F.min(column), F.max(column)).first()
    if lo is None or -(1 << 31) <= lo <= hi < 1 << 31:
        return None
    return global_positions(table.where(F.col(column).isNotNull()).select(F.col(column).alias("known")).distinct(), [F.col("known")], "number")


def exchanged(df: DataFrame, column: str, numbers: DataFrame | None, given: str, wanted: str) -> DataFrame:
    """``df`` with the values of ``column`` taken from ``given`` to ``wanted`` in ``numbers``, or as it is without them."""
    if numbers is None:
        return df
    pairs = numbers.select(F.col(given).alias("_given"), F.col(wanted).alias("_wanted"))
    return df.join(pairs, F.col(column) == F.col("_given")).withColumn(column, F.col("_wanted")).drop("_given", "_wanted")


def product_recommendations(
    order_detail: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    k: int = 10,
    rank: int = 16,
    max_iter: int = 10,
    seed: int = 42,
    alpha: float = 2.0,
    reg_param: float = 1.0,
) -> DataFrame:
    """Ten products per customer that customers with similar baskets bought, not yet bought by them.

    Implicit-feedback ALS factorises the customer x product purchase matrix
    (line counts as confidence) without ever pairing customers or products
    with each other. It takes 32-bit ids only, so longer ones are numbered for
    it. Scores are dot products of the factors: product
    factors (one row per catalogue product, size-checked) are broadcast and
    each task scores its own customers in vectorised batches, keeping the
    best ``k`` products the customer has not bought. The defaults (rank 16,
    alpha 2, regParam 1) were chosen on purchases held out after a cut-off
    date, where they match or beat recommending the most popular products.
    """
    import numpy as np
    import pandas as pd
    from pyspark.ml.recommendation import ALS

    lines = clean_lines(order_detail, ["order_customer_id", "order_item_product_id"])
    known = products.select(F.col("product_id"))
    cust = customers.select("customer_id")
    bought = (
        lines.join(cust, lines["order_customer_id"] == cust["customer_id"])
        .join(known, lines["order_item_product_id"] == known["product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).cast("float").alias("lines"))
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=True,
        alpha=alpha,
        userCol="customer_id",
        itemCol="product_id",
        ratingCol="lines",
        seed=seed,
        coldStartStrategy="drop",
    )
    users, items = int_numbers(customers, "customer_id"), int_numbers(products, "product_id")
    model = als.fit(exchanged(exchanged(bought, "customer_id", users, "known", "number"), "product_id", items, "known", "number"))
    item_factors = exchanged(model.itemFactors, "id", items, "number", "known")
    n_items = item_factors.count()
    if n_items > 5_000_000:
        raise ValueError("product catalogue too large to score by broadcast")
    scored = item_factors.toPandas()
    item_ids = scored["id"].to_numpy(dtype=np.int64)
    item_mat = np.vstack(scored["features"].to_numpy()).astype(np.float32) if len(scored) else np.zeros((0, rank), np.float32)
    spark = order_detail.sparkSession
    b_ids = spark.sparkContext.broadcast(item_ids)
    b_mat = spark.sparkContext.broadcast(item_mat)
    owned = bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("owned"))
    buyers = exchanged(model.userFactors, "id", users, "number", "known")
    users = buyers.select(F.col("id").alias("customer_id"), "features").join(owned, "customer_id", "left")

    # scores of at most this many (customer, product) cells are held at once
    cells = 1 << 22
    chunk = max(1, cells // max(1, len(item_ids)))

    def score(batches):
        ids = b_ids.value
        mat = b_mat.value
        pos = {int(v): i for i, v in enumerate(ids)}
        for pdf in batches:
            if pdf.empty or len(ids) == 0:
                continue
            for lo in range(0, len(pdf), chunk):
                part = pdf.iloc[lo : lo + chunk]
                u = np.vstack(part["features"].to_numpy()).astype(np.float32)
                s = u @ mat.T
                for row, owned_list in enumerate(part["owned"]):
                    if owned_list is not None:
                        idx = [pos[int(p)] for p in owned_list if int(p) in pos]
                        s[row, idx] = -np.inf
                top = min(k, s.shape[1])
                best = np.argpartition(-s, top - 1, axis=1)[:, :top]
                out_c, out_r, out_p, out_s = [], [], [], []
                for row in range(s.shape[0]):
                    cand = best[row]
                    cand = cand[np.isfinite(s[row, cand])]
                    order = cand[np.lexsort((ids[cand], -s[row, cand]))]
                    cid = int(part["customer_id"].iat[row])
                    for rank, j in enumerate(order, start=1):
                        out_c.append(cid)
                        out_r.append(rank)
                        out_p.append(int(ids[j]))
                        out_s.append(float(s[row, j]))
                yield pd.DataFrame({"customer_id": out_c, "rank": out_r, "product_id": out_p, "score": out_s})

    recs = users.mapInPandas(score, "customer_id long, rank int, product_id long, score double")
    names = products.select("product_id", "product_name")
    return recs.join(names, "product_id").select("customer_id", "rank", "product_id", "product_name", "score")


def product_pair_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_pair_counts(SourceTables(spark, source_dir).order_detail)


def product_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return product_recommendations(t.order_detail, t.customers, t.products)


PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, order_item_product_id AS product FROM order_detail),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
i AS (SELECT product, COUNT(*) AS item_orders FROM b GROUP BY product),
p AS (SELECT x.product AS product_a, y.product AS product_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product < y.product GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.orders, p.orders / n.n AS support, p.orders / i.item_orders AS confidence_ab
FROM p, n, i WHERE i.product = p.product_a AND p.orders >= 0.002 * n.n
"""

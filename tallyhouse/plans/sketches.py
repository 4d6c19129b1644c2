"""Approximate summaries: distinct customers, order-value quantiles and heavy-hitter products.

These use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which are built per task and merged,
so a month with a third of all orders costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.sources.tables import SourceTables

# HyperLogLog++ relative standard deviation: about 1%, well inside a 5% bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_customers_by_month(order_detail: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return order_detail.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("order_customer_id", rsd).cast("double").alias("customers_estimate")
    )


def approx_order_value_quantiles(order_detail: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month of the order's first order_date.

    Order values are summed as decimals, so a value does not depend on the
    order in which a task adds up the lines.
    """
    orders = (
        order_detail.groupBy("order_id")
        .agg(
            F.sum(F.col("order_item_subtotal").cast("decimal(20,6)")).cast("double").alias("value"),
            F.min("order_date").alias("first_at"),
        )
        .where(F.col("value").isNotNull())
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy(month_start("first_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def heavy_hitter_products(order_detail: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products on at least ``share`` of all lines.

    Counting per product id is combined map-side into one partial row per
    product and task, which is as cheap as a count-min sketch here and
    gives exact counts, well inside the allowed error.
    """
    counts = order_detail.groupBy("order_item_product_id").agg(F.count(F.lit(1)).cast("double").alias("lines_estimate"))
    total = counts.select(F.sum("lines_estimate")).scalar()
    return counts.where(F.col("lines_estimate") >= total * F.lit(share)).select(
        "order_item_product_id", "lines_estimate", (F.col("lines_estimate") / total).alias("share_estimate")
    )


def approx_distinct_customers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(SourceTables(spark, source_dir).order_detail)


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_quantiles(SourceTables(spark, source_dir).order_detail)


def heavy_hitter_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_products(SourceTables(spark, source_dir).order_detail)

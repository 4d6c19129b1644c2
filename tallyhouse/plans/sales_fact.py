"""One wide table of clean order lines, for reports to start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.money import to_money
from tallyhouse.operators.dedupe import clean_lines
from tallyhouse.schemas import MONEY
from tallyhouse.session import new_run_dir
from tallyhouse.sinks.warehouse import publish_mart, read_table
from tallyhouse.sources.tables import SourceTables

SALES_FACT = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("amount", MONEY),
        T.StructField("trans_date", T.DateType()),
    ]
)


def _plain(column: str) -> Column:
    return F.upper(F.trim(column))


def sales_fact(
    order_detail: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame, departments: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """The latest version of every order line with its buyer's territory and its product's place in the hierarchy.

    No line drops: what has no match, or hangs on something without one, is
    NULL. Statuses and states lose outer spaces and are upper-cased. Of
    several names of a territory the one with the smallest id counts.
    """
    lines = clean_lines(
        order_detail,
        ["order_id", "order_status", "order_customer_id", "order_item_product_id", "order_item_quantity", "order_item_product_price", "order_item_subtotal", "trans_date"],
    )
    states = state_codes.groupBy(F.col("us_state_code_abbr").alias("customer_state")).agg(F.min_by("us_state_code_name", "us_state_code_id").alias("state_name"))
    buyers = customers.select("customer_id", _plain("customer_state").alias("customer_state")).join(states, "customer_state", "left")
    hierarchy = (
        products.select("product_id", "product_name", F.col("product_category_id").alias("category_id"))
        .join(categories.select("category_id", "category_name", F.col("category_department_id").alias("department_id")), "category_id", "left")
        .join(departments.select("department_id", "department_name"), "department_id", "left")
    )
    named = lines.withColumnsRenamed({"order_customer_id": "customer_id", "order_item_product_id": "product_id", "order_item_quantity": "quantity"})
    found = named.join(hierarchy, "product_id", "left").join(buyers, "customer_id", "left")
    money = {"unit_price": to_money("order_item_product_price"), "amount": to_money("order_item_subtotal")}
    return found.withColumns({"order_status": _plain("order_status"), **money}).select(*SALES_FACT.fieldNames())


def publish_sales_fact_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Publish the table partitioned by day, replacing an earlier one, and read it back."""
    t = SourceTables(spark, source_dir)
    path = path or new_run_dir(spark, "sales-fact")
    publish_mart(sales_fact(t.order_detail, t.customers, t.products, t.categories, t.departments, t.us_state_codes), path, SALES_FACT, None, None)
    return read_table(spark, path, SALES_FACT)


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), checked by the tests

PUBLISH_SALES_FACT_SQL = """
WITH lines AS (
  SELECT DISTINCT * EXCLUDE (rn) FROM (
    SELECT *, rank() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC) AS rn FROM order_detail) WHERE rn = 1),
buyers AS (SELECT customer_id, upper(trim(customer_state, ' ')) AS customer_state FROM customers),
states AS (SELECT us_state_code_abbr, arg_min(us_state_code_name, us_state_code_id) AS state_name FROM us_state_codes GROUP BY 1)
SELECT l.order_item_id, l.order_id, upper(trim(l.order_status, ' ')), l.order_customer_id, b.customer_state, s.state_name,
       l.order_item_product_id, p.product_name, c.category_name, d.department_name, l.order_item_quantity,
       CAST(l.order_item_product_price AS DECIMAL(8,2)), CAST(l.order_item_subtotal AS DECIMAL(8,2)), l.trans_date
FROM lines l
LEFT JOIN buyers b ON b.customer_id = l.order_customer_id
LEFT JOIN states s ON s.us_state_code_abbr = b.customer_state
LEFT JOIN products p ON p.product_id = l.order_item_product_id
LEFT JOIN categories c ON c.category_id = p.product_category_id
LEFT JOIN departments d ON d.department_id = c.category_department_id
"""

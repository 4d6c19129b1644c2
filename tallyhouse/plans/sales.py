"""Sales analytics over order lines: by day, department, category, product, status and territory.

Unless a report says otherwise, lines are the cleaned lines: verbatim
repeats reduced to one and only the latest version of every order line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date, in_closed_range, month_start
from tallyhouse.functions.money import money_sum, to_money
from tallyhouse.functions.status import CANONICAL_STATUSES, UNKNOWN, canonical_status
from tallyhouse.operators.dedupe import clean_lines
from tallyhouse.operators.interval_join import interval_join
from tallyhouse.operators.lookups import product_departments, resolve_departments
from tallyhouse.operators.windows import count_per_window, windows_frame
from tallyhouse.plans.defaults import MART_HI, MART_LO, WINDOW_DAYS
from tallyhouse.schemas import MONEY_SUM
from tallyhouse.sources.tables import SourceTables


def department_lines(t: SourceTables, keep_null_dates: bool = False) -> DataFrame:
    """Cleaned lines resolved to category and department, subtotal as cents."""
    lines = clean_lines(t.order_detail, ["order_id", "order_item_product_id", "order_item_subtotal", "trans_date"])
    if not keep_null_dates:
        lines = lines.where(F.col("trans_date").isNotNull())
    lines = lines.withColumn("amount", to_money("order_item_subtotal"))
    return resolve_departments(lines, t.products, t.categories, t.departments)


def daily_department_sales(lines: DataFrame) -> DataFrame:
    """Per (trans_date, department): sales, lines and distinct orders."""
    return lines.groupBy("trans_date", "department_name").agg(
        money_sum("amount").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )


def department_category_rollup(lines: DataFrame) -> DataFrame:
    """Yearly sales per department and category, with department subtotals and a yearly total."""
    rolled = (
        lines.withColumn("year", F.year("trans_date"))
        .rollup("year", "department_name", "category_name")
        .agg(
            money_sum("amount").alias("sales"),
            F.count(F.lit(1)).alias("lines"),
            F.grouping("year").alias("g_year"),
            F.grouping("department_name").alias("g_dept"),
            F.grouping("category_name").alias("g_cat"),
        )
        .where(F.col("g_year") == 0)
    )
    level = F.when(F.col("g_dept") == 1, "total").when(F.col("g_cat") == 1, "department").otherwise("category")
    return rolled.select(
        F.col("year").cast("int"), "department_name", "category_name", level.alias("level"), "sales", "lines"
    )


def top_products_by_department(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with most revenue in each department (a top-k report).

    Revenue is summed per product first (map-side combined), so the ranking
    window only sees one row per department and product.
    """
    per_product = lines.groupBy("department_name", "product_id", "product_name").agg(
        money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("department_name").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("department_name", "rank", "product_id", "product_name", "revenue", "lines")
    )


def running_daily_sales(order_detail: DataFrame) -> DataFrame:
    """Company-wide sales per day and the running total from the first day.

    The running sum runs over the daily totals (one row per calendar day), so
    the single ordered window holds a few thousand rows whatever the data size.
    """
    lines = clean_lines(order_detail, ["trans_date", "order_item_subtotal"]).where(F.col("trans_date").isNotNull())
    daily = lines.groupBy("trans_date").agg(
        F.coalesce(F.sum(to_money("order_item_subtotal")), F.lit(0)).cast(MONEY_SUM).alias("day_sales")
    )
    w = Window.orderBy("trans_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("trans_date", "day_sales", F.sum("day_sales").over(w).cast("decimal(28,2)").alias("running_sales"))


def daily_department_calendar(lines: DataFrame) -> DataFrame:
    """Daily sales per department on every calendar day between the first and last sale (0 if none).

    The overall first and last day come from a window over the daily totals
    (one row per department and day, so bounded by the calendar, not by the
    number of lines); each department's calendar is generated from them and
    left-joined to its totals. No round trip through the driver.
    """
    daily = lines.groupBy("department_name", "trans_date").agg(F.sum("amount").alias("s"))
    everything = Window.partitionBy()
    spans = (
        daily.select(
            "department_name",
            F.min("trans_date").over(everything).alias("lo"),
            F.max("trans_date").over(everything).alias("hi"),
        )
        .groupBy("department_name")
        .agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    )
    calendar = spans.select("department_name", F.explode(F.sequence("lo", "hi")).alias("trans_date"))
    return calendar.join(daily, ["department_name", "trans_date"], "left").select(
        "department_name", "trans_date", F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM).alias("day_sales")
    )


def department_sales_7day_average(lines: DataFrame) -> DataFrame:
    """Trailing seven-day average of daily sales per department, missing days as 0.

    The window runs per department over one row per calendar day.
    """
    filled = daily_department_calendar(lines)
    w = Window.partitionBy("department_name").orderBy("trans_date").rowsBetween(-6, Window.currentRow)
    return filled.withColumn("avg_7d", F.sum("day_sales").over(w).cast("double") / 7)


def order_status_mix_by_month(order_detail: DataFrame) -> DataFrame:
    """Orders per month and canonical status, one column per status."""
    per_order = (
        order_detail.select(
            "order_id",
            F.struct(F.col("updated_at"), canonical_status("order_status").alias("status"), F.col("order_date")).alias("v"),
        )
        .groupBy("order_id")
        .agg(F.max("v").alias("v"))
        .select("order_id", F.col("v.status").alias("status"), month_start("v.order_date").alias("month"))
    )
    aggs = [
        F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("bigint").alias(s.lower())
        for s in (*CANONICAL_STATUSES, UNKNOWN)
    ]
    return per_order.groupBy("month").agg(*aggs, F.count(F.lit(1)).alias("orders"))


def distinct_customers_by_day(order_detail: DataFrame) -> DataFrame:
    """Exact distinct customers and orders, and all rows, per trans_date."""
    return (
        order_detail.where(F.col("trans_date").isNotNull())
        .groupBy("trans_date")
        .agg(
            F.countDistinct("order_customer_id").alias("customers"),
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def product_sales_summary(order_detail: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per product id, with its share of all lines.

    The per-product aggregate is combined map-side, so the product holding a
    tenth of all lines costs one partial row per task before the shuffle.
    """
    lines = clean_lines(order_detail, ["order_item_product_id", "order_item_quantity", "order_item_subtotal"])
    per_product = lines.groupBy("order_item_product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("order_item_quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(to_money("order_item_subtotal")), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    total = per_product.select(F.sum("lines")).scalar()
    names = products.select("product_id", "product_name")
    return per_product.join(names, per_product["order_item_product_id"] == names["product_id"], "left").select(
        F.col("order_item_product_id").alias("product_id"),
        "product_name",
        "lines",
        "units",
        "revenue",
        (F.col("lines") / total).cast("double").alias("share_of_lines"),
    )


def territory_monthly_sales(order_detail: DataFrame, customers: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Monthly sales per buyer territory (the customer's own state, not the bridge).

    Lines are first reduced to one row per (month, customer) with its sales
    and distinct orders; only those rows meet the customers table, so a
    customer with a huge number of orders is one row per month in the join.
    An order belongs to one customer, so summing per-customer distinct
    orders gives the distinct orders of the territory.
    """
    lines = clean_lines(order_detail, ["trans_date", "order_customer_id", "order_id", "order_item_subtotal"]).where(
        F.col("trans_date").isNotNull()
    )
    per_customer = lines.groupBy(month_start("trans_date").alias("month"), "order_customer_id").agg(
        F.sum(to_money("order_item_subtotal")).alias("s"), F.countDistinct("order_id").alias("n_orders")
    )
    cust = customers.select("customer_id", F.upper(F.trim("customer_state")).alias("cstate"))
    joined = per_customer.join(cust, per_customer["order_customer_id"] == cust["customer_id"], "left")
    state = F.when(F.col("cstate").isNull() | (F.col("cstate") == ""), F.lit(UNKNOWN)).otherwise(F.col("cstate"))
    monthly = joined.groupBy("month", state.alias("state")).agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast(MONEY_SUM).alias("sales"),
        F.sum("n_orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
    )
    names = state_codes.select(F.col("us_state_code_abbr").alias("state"), F.col("us_state_code_name").alias("state_name"))
    return monthly.join(names, "state", "left").select("month", "state", "state_name", "sales", "orders", "customers")


def order_line_departments(order_detail: DataFrame, products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Every order line resolved to its department (unresolved lines drop, repeats kept)."""
    lookup = product_departments(products, categories, departments)
    return order_detail.join(lookup, order_detail["order_item_product_id"] == lookup["product_id"]).select(
        "order_item_id", "order_id", "trans_date", "order_status", "order_item_subtotal", "category_id", "department_name"
    )


def order_line_territory_pairs(order_detail: DataFrame, bridge: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Each line in [lo, hi] paired with every bridge row whose closed interval holds its day."""
    lines = order_detail.where(in_closed_range("trans_date", lo, hi)).select(
        "order_item_id", "trans_date", "order_item_subtotal"
    )
    b = bridge.select("us_bridge_id", "us_state_code_abbr", "employee_id", "comm_start_eff_date", "comm_end_eff_date")
    paired = interval_join(lines, b, "trans_date", "comm_start_eff_date", "comm_end_eff_date", lo, hi)
    return paired.select("order_item_id", "trans_date", "order_item_subtotal", "us_bridge_id", "us_state_code_abbr", "employee_id")


def count_lines_in_range(order_detail: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Rows with trans_date in [lo, hi] (NULL bound: open) and all rows, in one pass."""
    return order_detail.agg(
        F.count_if(in_closed_range("trans_date", lo, hi)).alias("rows_in_range"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def max_loaded_date(table: DataFrame, col: str = "trans_date") -> DataFrame:
    """High-water mark: the latest non-NULL day and the day after it."""
    return table.agg(F.max(col).alias("max_trans_date")).select(
        "max_trans_date", F.date_add("max_trans_date", 1).alias("next_load_date")
    )


def load_windows(order_detail: DataFrame, lo: dt.date, hi: dt.date, n: int) -> DataFrame:
    """The load windows of [lo, hi] with the number of lines in each (0 if none)."""
    spark = order_detail.sparkSession
    windows = windows_frame(spark, lo, hi, n)
    counts = count_per_window(order_detail, "trans_date", lo, hi, n, "line_count")
    # the window list has one row per window of the requested range
    return (
        windows.join(F.broadcast(counts), "window_index", "left")
        .select("window_index", "window_start", "window_end", F.coalesce("line_count", F.lit(0)).alias("line_count"))
    )


# ---------------------------------------------------------------- jobs


def daily_department_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_department_sales(department_lines(SourceTables(spark, source_dir)))


def department_category_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return department_category_rollup(department_lines(SourceTables(spark, source_dir)))


def top_products_by_department_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_department(department_lines(SourceTables(spark, source_dir), keep_null_dates=True))


def running_daily_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_daily_sales(SourceTables(spark, source_dir).order_detail)


def department_sales_7day_average_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return department_sales_7day_average(department_lines(SourceTables(spark, source_dir)))


def order_status_mix_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_mix_by_month(SourceTables(spark, source_dir).order_detail)


def distinct_customers_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_customers_by_day(SourceTables(spark, source_dir).order_detail)


def product_sales_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return product_sales_summary(t.order_detail, t.products)


def territory_monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return territory_monthly_sales(t.order_detail, t.customers, t.us_state_codes)


def order_line_departments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return order_line_departments(t.order_detail, t.products, t.categories, t.departments)


def order_line_territory_pairs_job(spark: SparkSession, source_dir: str, lo=MART_LO, hi=MART_HI) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return order_line_territory_pairs(t.order_detail, t.us_state_reg_emp_br, as_date(lo), as_date(hi))


def count_lines_in_range_job(spark: SparkSession, source_dir: str, lo=MART_LO, hi=MART_HI) -> DataFrame:
    return count_lines_in_range(SourceTables(spark, source_dir).order_detail, as_date(lo), as_date(hi))


def max_loaded_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return max_loaded_date(SourceTables(spark, source_dir).order_detail)


def load_windows_job(spark: SparkSession, source_dir: str, lo=MART_LO, hi=MART_HI, n: int = WINDOW_DAYS) -> DataFrame:
    return load_windows(SourceTables(spark, source_dir).order_detail, as_date(lo), as_date(hi), n)


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), checked by the tests

_CLEAN_LINES_CTE = """
WITH clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM order_detail)) WHERE rn = 1),
dept_lines AS (
  SELECT l.*, CAST(l.order_item_subtotal AS DECIMAL(8,2)) AS amount, p.product_name, c.category_id, c.category_name,
         d.department_name
  FROM clean l JOIN products p ON l.order_item_product_id = p.product_id
  JOIN categories c ON p.product_category_id = c.category_id
  JOIN departments d ON c.category_department_id = d.department_id)
"""

DAILY_DEPARTMENT_SALES_SQL = _CLEAN_LINES_CTE + """
SELECT trans_date, department_name, CAST(SUM(amount) AS DECIMAL(18,2)) AS sales, COUNT(*) AS lines,
       COUNT(DISTINCT order_id) AS orders
FROM dept_lines WHERE trans_date IS NOT NULL GROUP BY trans_date, department_name
"""

DEPARTMENT_CATEGORY_ROLLUP_SQL = _CLEAN_LINES_CTE + """
, y AS (SELECT CAST(year(trans_date) AS INTEGER) AS year, department_name, category_name, amount
        FROM dept_lines WHERE trans_date IS NOT NULL)
SELECT year, department_name, category_name, 'category' AS level, CAST(SUM(amount) AS DECIMAL(18,2)) AS sales, COUNT(*) AS lines
FROM y GROUP BY 1, 2, 3
UNION ALL
SELECT year, department_name, NULL, 'department', CAST(SUM(amount) AS DECIMAL(18,2)), COUNT(*) FROM y GROUP BY 1, 2
UNION ALL
SELECT year, NULL, NULL, 'total', CAST(SUM(amount) AS DECIMAL(18,2)), COUNT(*) FROM y GROUP BY 1
"""

TOP_PRODUCTS_BY_DEPARTMENT_SQL = _CLEAN_LINES_CTE + """
SELECT department_name, rank, product_id, product_name, revenue, lines FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY department_name ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM (SELECT department_name, order_item_product_id AS product_id, product_name,
               CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS lines
        FROM dept_lines GROUP BY 1, 2, 3))
WHERE rank <= 5
"""

RUNNING_DAILY_SALES_SQL = _CLEAN_LINES_CTE + """
SELECT trans_date, day_sales, CAST(SUM(day_sales) OVER (ORDER BY trans_date) AS DECIMAL(28,2)) AS running_sales
FROM (SELECT trans_date, CAST(COALESCE(SUM(CAST(order_item_subtotal AS DECIMAL(8,2))), 0) AS DECIMAL(18,2)) AS day_sales
      FROM clean WHERE trans_date IS NOT NULL GROUP BY trans_date)
"""

DEPARTMENT_SALES_7DAY_AVERAGE_SQL = _CLEAN_LINES_CTE + """
, daily AS (SELECT department_name, trans_date, SUM(amount) AS s FROM dept_lines WHERE trans_date IS NOT NULL GROUP BY 1, 2),
cal AS (SELECT d.department_name, CAST(g.day AS DATE) AS trans_date
        FROM (SELECT DISTINCT department_name FROM daily) d,
             (SELECT unnest(generate_series(min(trans_date), max(trans_date), INTERVAL 1 DAY)) AS day FROM daily) g),
filled AS (SELECT c.department_name, c.trans_date, CAST(COALESCE(d.s, 0) AS DECIMAL(18,2)) AS day_sales
           FROM cal c LEFT JOIN daily d USING (department_name, trans_date))
SELECT department_name, trans_date, day_sales,
       CAST(SUM(day_sales) OVER (PARTITION BY department_name ORDER BY trans_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM filled
"""

ORDER_STATUS_MIX_BY_MONTH_SQL = """
WITH r AS (
  SELECT order_id, updated_at, order_date,
         CASE WHEN upper(trim(order_status)) IN ('COMPLETE','PENDING_PAYMENT','PROCESSING','PENDING','CLOSED','ON_HOLD',
                    'SUSPECTED_FRAUD','CANCELED','PAYMENT_REVIEW') THEN upper(trim(order_status)) ELSE 'UNKNOWN' END AS status
  FROM order_detail),
o AS (SELECT order_id, status, CAST(date_trunc('month', order_date) AS DATE) AS month FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, status DESC, order_date DESC) AS rn FROM r)
      WHERE rn = 1)
SELECT month,
  COUNT(*) FILTER (WHERE status = 'COMPLETE') AS complete,
  COUNT(*) FILTER (WHERE status = 'PENDING_PAYMENT') AS pending_payment,
  COUNT(*) FILTER (WHERE status = 'PROCESSING') AS processing,
  COUNT(*) FILTER (WHERE status = 'PENDING') AS pending,
  COUNT(*) FILTER (WHERE status = 'CLOSED') AS closed,
  COUNT(*) FILTER (WHERE status = 'ON_HOLD') AS on_hold,
  COUNT(*) FILTER (WHERE status = 'SUSPECTED_FRAUD') AS suspected_fraud,
  COUNT(*) FILTER (WHERE status = 'CANCELED') AS canceled,
  COUNT(*) FILTER (WHERE status = 'PAYMENT_REVIEW') AS payment_review,
  COUNT(*) FILTER (WHERE status = 'UNKNOWN') AS unknown,
  COUNT(*) AS orders
FROM o GROUP BY month
"""

DISTINCT_CUSTOMERS_BY_DAY_SQL = """
SELECT trans_date, COUNT(DISTINCT order_customer_id) AS customers, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines
FROM order_detail WHERE trans_date IS NOT NULL GROUP BY trans_date
"""

PRODUCT_SALES_SUMMARY_SQL = _CLEAN_LINES_CTE + """
SELECT l.order_item_product_id AS product_id, p.product_name, COUNT(*) AS lines,
       CAST(COALESCE(SUM(order_item_quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(order_item_subtotal AS DECIMAL(8,2))), 0) AS DECIMAL(18,2)) AS revenue,
       COUNT(*) / (SELECT COUNT(*) FROM clean) AS share_of_lines
FROM clean l LEFT JOIN products p ON l.order_item_product_id = p.product_id
GROUP BY l.order_item_product_id, p.product_name
"""

TERRITORY_MONTHLY_SALES_SQL = _CLEAN_LINES_CTE + """
, t AS (
  SELECT CAST(date_trunc('month', l.trans_date) AS DATE) AS month,
         CASE WHEN c.customer_state IS NULL OR trim(c.customer_state) = '' THEN 'UNKNOWN'
              ELSE upper(trim(c.customer_state)) END AS state,
         l.order_id, l.order_customer_id, CAST(l.order_item_subtotal AS DECIMAL(8,2)) AS amount
  FROM clean l LEFT JOIN customers c ON c.customer_id = l.order_customer_id
  WHERE l.trans_date IS NOT NULL)
SELECT t.month, t.state, s.us_state_code_name AS state_name,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS sales,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT order_customer_id) AS customers
FROM t LEFT JOIN us_state_codes s ON s.us_state_code_abbr = t.state
GROUP BY t.month, t.state, s.us_state_code_name
"""

ORDER_LINE_DEPARTMENTS_SQL = """
SELECT l.order_item_id, l.order_id, l.trans_date, l.order_status, l.order_item_subtotal, c.category_id, d.department_name
FROM order_detail l JOIN products p ON l.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
"""

ORDER_LINE_TERRITORY_PAIRS_SQL = """
SELECT l.order_item_id, l.trans_date, l.order_item_subtotal, b.us_bridge_id, b.us_state_code_abbr, b.employee_id
FROM order_detail l JOIN us_state_reg_emp_br b
  ON l.trans_date BETWEEN b.comm_start_eff_date AND b.comm_end_eff_date
WHERE l.trans_date BETWEEN DATE '2017-06-24' AND DATE '2017-08-29'
"""

COUNT_LINES_IN_RANGE_SQL = """
SELECT COUNT(*) FILTER (WHERE trans_date BETWEEN DATE '2017-06-24' AND DATE '2017-08-29') AS rows_in_range,
       COUNT(*) AS total_rows
FROM order_detail
"""

MAX_LOADED_DATE_SQL = """
SELECT max(trans_date) AS max_trans_date, CAST(max(trans_date) + INTERVAL 1 DAY AS DATE) AS next_load_date FROM order_detail
"""

LOAD_WINDOWS_SQL = """
WITH w AS (
  SELECT CAST(k AS INTEGER) AS window_index,
         CASE WHEN k = 0 THEN DATE '2017-06-24' ELSE CAST(DATE '2017-06-24' + INTERVAL (k * 7 + 1) DAY AS DATE) END AS window_start,
         LEAST(CAST(DATE '2017-06-24' + INTERVAL ((k + 1) * 7) DAY AS DATE), DATE '2017-08-29') AS window_end
  FROM range(0, 10) t(k)
  WHERE CASE WHEN k = 0 THEN DATE '2017-06-24' ELSE CAST(DATE '2017-06-24' + INTERVAL (k * 7 + 1) DAY AS DATE) END <= DATE '2017-08-29')
SELECT w.window_index, w.window_start, w.window_end, COUNT(l.trans_date) AS line_count
FROM w LEFT JOIN order_detail l ON l.trans_date BETWEEN w.window_start AND w.window_end
GROUP BY 1, 2, 3
"""

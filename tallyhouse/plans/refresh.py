"""The nightly flow: load every source table, reconcile, and only then publish the marts.

The marts read the warehouse copies, not the source, so they publish exactly
what was validated. Publishing is blocked when any table is missing or any
count mismatches; commission is published before stats.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date, in_closed_range
from tallyhouse.plans.defaults import MART_HI, MART_LO
from tallyhouse.plans.loads import DEFAULT_MANIFEST, LoadValidationError, Warehouse, incremental_load, ingest_tables
from tallyhouse.plans.marts import commission_report, sales_stats
from tallyhouse.schemas import COMMISSION_MART, SOURCE_SCHEMAS, STATS_MART
from tallyhouse.session import new_run_dir
from tallyhouse.sinks.warehouse import publish_mart
from tallyhouse.sources.tables import SourceTables

MART_INPUTS = ("order_detail", "employee", "us_state_reg_emp_br", "us_state_codes", "products", "categories", "departments")
EMPTY_RESULT = "mart string, trans_date date, rows long"


def refresh_marts(
    spark: SparkSession,
    read_source: Callable[[str], DataFrame],
    warehouse: Warehouse,
    lo: dt.date | None,
    hi: dt.date | None,
) -> DataFrame:
    """Load and reconcile all tables, then publish commission and stats for [lo, hi].

    Returns one row per published partition (mart, trans_date, rows), read
    back from the marts; empty when publishing was blocked.
    """
    try:
        audit = ingest_tables(spark, read_source, warehouse, DEFAULT_MANIFEST).collect()
    except Exception as exc:  # a missing input blocks publishing
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], EMPTY_RESULT)
        raise
    loaded = {r["table_name"] for r in audit}
    if not all(r["matches"] for r in audit) or not set(MART_INPUTS) <= loaded:
        return spark.createDataFrame([], EMPTY_RESULT)

    publish_marts(spark, warehouse, lo, hi)
    return published_rows(spark, warehouse, lo, hi, ("commission", "stats")).withColumnRenamed("table_name", "mart")


def publish_marts(spark: SparkSession, warehouse: Warehouse, lo: dt.date | None, hi: dt.date | None) -> None:
    """Publish commission, then stats, for [lo, hi] from the warehouse's tables."""

    def wh(name: str) -> DataFrame:
        return warehouse.read(spark, name, SOURCE_SCHEMAS[name])

    commission_path = warehouse.path("commission")
    stats_path = warehouse.path("stats")
    publish_mart(
        commission_report(wh("order_detail"), wh("employee"), wh("us_state_reg_emp_br"), wh("us_state_codes"), lo, hi),
        commission_path,
        COMMISSION_MART,
        lo,
        hi,
    )
    publish_mart(
        sales_stats(wh("order_detail"), wh("products"), wh("categories"), wh("departments"), wh("us_state_reg_emp_br"), lo, hi),
        stats_path,
        STATS_MART,
        lo,
        hi,
    )

def published_rows(spark: SparkSession, warehouse: Warehouse, lo: dt.date | None, hi: dt.date | None, tables: tuple[str, ...]) -> DataFrame:
    """(table_name, trans_date, rows) of the days of [lo, hi], read back from the tables."""
    schemas = SOURCE_SCHEMAS | {"commission": COMMISSION_MART, "stats": STATS_MART}
    parts = [
        spark.read.schema(schemas[name]).parquet(warehouse.path(name)).where(in_closed_range("trans_date", lo, hi))
        .groupBy("trans_date").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "trans_date", "rows")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def incremental_refresh(
    spark: SparkSession,
    read_source: Callable[[str], DataFrame],
    warehouse: Warehouse,
    as_of: dt.date,
) -> DataFrame:
    """The daily run: load the new days of order_detail, then publish both marts for exactly those days.

    The small tables are replaced before the marts are published; order_detail
    and the marts keep the files of all other days. Returns (table_name,
    trans_date, rows) for every day written, or no rows when the source has
    nothing new; then nothing is written. A run that was stopped before its
    marts were out is made up for by the next one.
    """

    def publish(first: dt.date | None, last: dt.date) -> None:
        small = tuple(spec for spec in DEFAULT_MANIFEST if spec.target in MART_INPUTS and spec.target != "order_detail")
        audit = ingest_tables(spark, read_source, warehouse, small).collect()
        if bad := [r["table_name"] for r in audit if not r["matches"]]:
            raise LoadValidationError(f"row counts differ, so no mart is published: {bad}")
        publish_marts(spark, warehouse, first, last)

    path = warehouse.path("order_detail")
    first, last, _, _ = incremental_load(read_source("order_detail"), path, "trans_date", as_of, SOURCE_SCHEMAS["order_detail"], then=publish)
    if last is None:
        return spark.createDataFrame([], "table_name string, trans_date date, rows long")
    return published_rows(spark, warehouse, first, last, ("order_detail", "commission", "stats"))


def refresh_marts_job(spark: SparkSession, source_dir: str, lo=MART_LO, hi=MART_HI, warehouse_root: str | None = None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    wh = Warehouse(warehouse_root or new_run_dir(spark, "warehouse"))
    return refresh_marts(spark, t.table, wh, as_date(lo), as_date(hi))

# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), checked by the tests

REFRESH_MARTS_SQL = """
WITH named AS (
  SELECT s.us_state_code_name, a.* FROM (
    SELECT DISTINCT e.employee_name, CAST(e.commission_rate AS DECIMAL(8,2)) AS commission_rate,
           b.us_state_code_abbr, b.comm_start_eff_date, b.comm_end_eff_date
    FROM us_state_reg_emp_br b JOIN employee e ON e.employee_id = b.employee_id) a
  JOIN us_state_codes s ON s.us_state_code_abbr = a.us_state_code_abbr),
totals AS (
  SELECT order_id, order_status, trans_date FROM order_detail
  WHERE trans_date BETWEEN DATE '2017-06-24' AND DATE '2017-08-29' GROUP BY order_id, order_status, trans_date),
stats AS (
  SELECT b.us_state_code_abbr, d.department_name, od.order_status, od.trans_date
  FROM order_detail od
  JOIN products p ON od.order_item_product_id = p.product_id
  JOIN categories c ON p.product_category_id = c.category_id
  JOIN departments d ON d.department_id = c.category_department_id
  JOIN us_state_reg_emp_br b ON od.trans_date BETWEEN b.comm_start_eff_date AND b.comm_end_eff_date
  WHERE od.trans_date BETWEEN DATE '2017-06-24' AND DATE '2017-08-29'
  GROUP BY ALL)
SELECT 'commission' AS mart, t.trans_date, COUNT(*) AS rows
FROM totals t JOIN named n ON t.trans_date BETWEEN n.comm_start_eff_date AND n.comm_end_eff_date GROUP BY t.trans_date
UNION ALL
SELECT 'stats', trans_date, COUNT(*) FROM stats GROUP BY trans_date
"""

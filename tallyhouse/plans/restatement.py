"""How new snapshots of the territory assignments change commission already reported.

A commission depends on an order's total, its day and the employee's rate
alone. So orders are summed once per day and rate, and from there on snapshots
of any number meet a table as small as the calendar, not the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import to_money
from tallyhouse.operators.interval_join import interval_join
from tallyhouse.plans.marts import commission_by_day_and_rate
from tallyhouse.session import written
from tallyhouse.sources.tables import SourceTables

AMOUNT = "decimal(36,2)"


def snapshot_assignments(snapshots: DataFrame, employee: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Each snapshot's distinct assignments to territories with a name, ids left out."""
    people = employee.select("employee_id", "employee_name", to_money("commission_rate").alias("commission_rate"))
    named = snapshots.join(people, "employee_id").join(state_codes.select("us_state_code_abbr", "us_state_code_name"), "us_state_code_abbr")
    return named.select(
        "snapshot_date", "us_state_code_name", "us_state_code_abbr", "employee_name", "commission_rate", "comm_start_eff_date", "comm_end_eff_date"
    ).distinct()


def commission_restatement(order_detail: DataFrame, employee: DataFrame, state_codes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per snapshot, month and employee: commission under the snapshot before and under this one, where they differ.

    Each snapshot is compared with the one next before it by date. A missing
    or NULL commission counts as 0. An assignment repeated within a snapshot,
    or under another id, counts once.
    """
    assignments = written(snapshot_assignments(snapshots, employee, state_codes), "assignments")
    rates = [r[0] for r in assignments.where("commission_rate is not null").select("commission_rate").distinct().collect()]  # one per employee at most
    order = Window.orderBy("snapshot_date")
    dates = snapshots.select("snapshot_date").distinct().select("snapshot_date", F.lag("snapshot_date").over(order).alias("earlier"), F.lead("snapshot_date").over(order).alias("later"))
    daily = written(commission_by_day_and_rate(order_detail, rates), "earned")
    paid = interval_join(daily, assignments, "trans_date", "comm_start_eff_date", "comm_end_eff_date", keys=(("rate", "commission_rate"),))
    monthly = paid.groupBy("snapshot_date", month_start("trans_date").alias("month"), "employee_name").agg(F.sum("earned").cast(AMOUNT).alias("earned"))
    monthly = written(monthly, "monthly").join(F.broadcast(dates), "snapshot_date")  # a row per snapshot
    none = F.lit(0).cast(AMOUNT)
    new = monthly.where("earlier is not null").select("snapshot_date", "month", "employee_name", none.alias("old"), F.col("earned").alias("new"))
    old = monthly.where("later is not null").select(F.col("later").alias("snapshot_date"), "month", "employee_name", F.col("earned").alias("old"), none.alias("new"))
    sums = [F.sum(c).cast(AMOUNT).alias(f"{c}_commission") for c in ("old", "new")]
    both = new.unionByName(old).groupBy("snapshot_date", "month", "employee_name").agg(*sums)
    return both.where("old_commission <> new_commission").withColumn("difference", (F.col("new_commission") - F.col("old_commission")).cast(AMOUNT))


def commission_restatement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    snapshots = spark.read.parquet(f"{source_dir.rstrip('/')}/us_state_reg_emp_br_snapshots.parquet")
    return commission_restatement(t.order_detail, t.employee, t.us_state_codes, snapshots)


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), checked by the tests

COMMISSION_RESTATEMENT_SQL = """
WITH named AS (
  SELECT DISTINCT b.snapshot_date, s.us_state_code_name, e.employee_name, CAST(e.commission_rate AS DECIMAL(8,2)) AS rate,
         b.us_state_code_abbr, b.comm_start_eff_date, b.comm_end_eff_date
  FROM us_state_reg_emp_br_snapshots b JOIN employee e ON e.employee_id = b.employee_id
  JOIN us_state_codes s ON s.us_state_code_abbr = b.us_state_code_abbr),
totals AS (
  SELECT order_id, order_status, trans_date, CAST(SUM(CAST(order_item_subtotal AS DECIMAL(8,2))) AS DECIMAL(18,2)) AS sales_amount
  FROM order_detail GROUP BY order_id, order_status, trans_date),
reported AS (
  SELECT n.snapshot_date, n.employee_name, CAST(date_trunc('month', t.trans_date) AS DATE) AS month,
         SUM(CAST(ROUND(n.rate * t.sales_amount, 2) AS DECIMAL(26,2))) AS earned
  FROM totals t JOIN named n ON t.trans_date BETWEEN n.comm_start_eff_date AND n.comm_end_eff_date GROUP BY ALL),
dates AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
  FROM (SELECT DISTINCT snapshot_date FROM us_state_reg_emp_br_snapshots)),
keys AS (
  SELECT DISTINCT d.snapshot_date, d.earlier, r.employee_name, r.month
  FROM dates d JOIN reported r ON r.snapshot_date IN (d.snapshot_date, d.earlier) WHERE d.earlier IS NOT NULL)
SELECT k.snapshot_date, k.month, k.employee_name, COALESCE(o.earned, 0) AS a, COALESCE(n.earned, 0) AS b, COALESCE(n.earned, 0) - COALESCE(o.earned, 0)
FROM keys k
LEFT JOIN reported o ON o.snapshot_date = k.earlier AND o.employee_name = k.employee_name AND o.month = k.month
LEFT JOIN reported n ON n.snapshot_date = k.snapshot_date AND n.employee_name = k.employee_name AND n.month = k.month
WHERE COALESCE(o.earned, 0) <> COALESCE(n.earned, 0)
"""

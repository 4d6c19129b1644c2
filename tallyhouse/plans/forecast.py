"""Forecast of daily sales per department.

Method: level times weekday index. Daily sales per department are laid on
a full calendar (days without sales count 0). The level is the mean daily
sales of the last ``level_weeks`` weeks; the weekday index is each
weekday's mean over the last ``index_weeks`` weeks divided by the overall
mean of those weeks. The forecast for a future day is level x index of its
weekday. Backtests on the shop's history (28-day horizons, four cut-off
points) put it ahead of a flat recent mean.

Everything is aggregated per (department, weekday) or per department; the
last history day comes from a window over the daily rows, which are bounded
by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans.sales import daily_department_calendar, department_lines
from tallyhouse.sources.tables import SourceTables

HORIZON_DAYS = 28
LEVEL_WEEKS = 12
INDEX_WEEKS = 52


def weekday_index_forecast(
    daily: DataFrame, horizon: int = HORIZON_DAYS, level_weeks: int = LEVEL_WEEKS, index_weeks: int = INDEX_WEEKS
) -> DataFrame:
    """``daily`` has (department_name, trans_date, day_sales) on every calendar day."""
    everything = Window.partitionBy()
    dated = daily.select(
        "department_name",
        "trans_date",
        F.col("day_sales").cast("double").alias("s"),
        F.max("trans_date").over(everything).alias("last_day"),
    )
    level = (
        dated.where(F.col("trans_date") > F.date_sub("last_day", level_weeks * 7))
        .groupBy("department_name")
        .agg(F.avg("s").alias("level"), F.first("last_day").alias("last_day"))
    )
    history = dated.where(F.col("trans_date") > F.date_sub("last_day", index_weeks * 7))
    overall = history.groupBy("department_name").agg(F.avg("s").alias("overall"))
    by_weekday = history.groupBy("department_name", F.dayofweek("trans_date").alias("dow")).agg(F.avg("s").alias("dow_mean"))
    index = by_weekday.join(overall, "department_name").select(
        "department_name",
        "dow",
        F.when(F.col("overall") == 0, F.lit(1.0)).otherwise(F.col("dow_mean") / F.col("overall")).alias("weekday_index"),
    )
    future = level.select(
        "department_name",
        "level",
        "last_day",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    return future.join(index, ["department_name", "dow"], "left").select(
        "department_name",
        "forecast_date",
        F.datediff("forecast_date", "last_day").cast("int").alias("horizon"),
        (F.col("level") * F.coalesce("weekday_index", F.lit(1.0))).alias("forecast_sales"),
        "level",
        F.coalesce("weekday_index", F.lit(1.0)).alias("weekday_index"),
    )


def department_sales_forecast(lines: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    return weekday_index_forecast(daily_department_calendar(lines), horizon)


def department_sales_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return department_sales_forecast(department_lines(SourceTables(spark, source_dir)))

"""Streaming daily sales that accept rows up to two days after the day ends.

A row is on time when ``updated_at < trans_date + 3 days``; later rows are
counted as late and kept out of the sales. Each micro-batch is reduced to
per-day partial sums and written under its own batch id, replacing any
earlier attempt of the same batch, so a replayed batch cannot count twice.
The result is the sum of the partials; because the rule looks only at the
row itself, it does not depend on how the stream was cut into batches. A
day is final once the stream has seen a row that arrived after its
allowance ended; its on-time figures are then recorded once, by the batch
that finalised it. A day first heard of after that is final at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import month_start, wall_clock
from tallyhouse.functions.money import to_money
from tallyhouse.schemas import MONEY_SUM
from tallyhouse.sinks.warehouse import table_exists
from tallyhouse.streaming.common import landing_stream, run_available

LATENESS_DAYS = 2
PARTIALS = "trans_date date, sales decimal(18,2), lines long, late_rows long, seen_until timestamp_ntz, batch_id long, month date"
FINAL = "trans_date date, sales decimal(18,2), lines long, batch_id long"


def on_time(lateness_days: int = LATENESS_DAYS) -> F.Column:
    return F.col("updated_at") < F.to_timestamp_ntz(F.date_add("trans_date", 1 + lateness_days))


def batch_partials(batch: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    rows = batch.where(F.col("trans_date").isNotNull())
    ok = on_time(lateness_days)
    return rows.groupBy("trans_date").agg(
        F.sum(F.when(ok, to_money("order_item_subtotal"))).alias("sales"),
        F.count_if(ok).alias("lines"),
        F.count_if(~ok).alias("late_rows"),
        F.max("updated_at").alias("seen_until"),
    )


def _write_batch(batch: DataFrame, batch_id: int, out: str, lateness_days: int = LATENESS_DAYS) -> None:
    """Partial sums of one batch, then the days this batch finalises.

    ``progress/batch_id=b`` holds the latest arrival seen up to batch b. A day
    is final once that passes its allowance; the batch that first passes it
    writes the day's sales and lines to ``final/batch_id=b``. On-time rows
    arrive before that point, so these figures never change afterwards;
    only the count of late rows can still grow. A day that was due before this
    batch and has no record yet had no row before it either, so its figures are
    this batch's own. Partial sums are filed by month, and only the months of
    newly due days are read again. Every output of a batch is written under its
    id and replaced if the batch runs again.
    """
    spark = batch.sparkSession
    parts = batch_partials(batch, lateness_days)
    own = f"{out}/partials/batch_id={batch_id}"
    parts.withColumn("month", month_start("trans_date")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(own)
    mine = spark.read.schema(PARTIALS).parquet(own)
    prev_seen = None
    if batch_id > 0 and table_exists(spark, f"{out}/progress/batch_id={batch_id - 1}"):
        prev_seen = spark.read.parquet(f"{out}/progress/batch_id={batch_id - 1}").first()["seen"]
    batch_seen = mine.agg(F.max("seen_until")).first()[0]
    seen = max([v for v in (prev_seen, batch_seen) if v is not None], default=None)
    spark.createDataFrame([(seen,)], "seen timestamp_ntz").write.mode("overwrite").parquet(f"{out}/progress/batch_id={batch_id}")
    if seen is None:
        return
    deadline = F.to_timestamp_ntz(F.date_add("trans_date", 1 + lateness_days))
    figures = [F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM).alias("sales"), F.sum("lines").cast("bigint").alias("lines")]
    earlier = spark.read.schema(PARTIALS).parquet(f"{out}/partials").where(F.col("batch_id") <= batch_id).where(deadline <= wall_clock(seen))
    if prev_seen is None:
        done = earlier.groupBy("trans_date").agg(*figures)
    else:
        first_day = (prev_seen - dt.timedelta(days=1 + lateness_days)).date()  # no day before it falls due now
        newly = earlier.where((F.col("month") >= F.lit(first_day.replace(day=1))) & (deadline > wall_clock(prev_seen)))
        overdue = mine.where(deadline <= wall_clock(prev_seen))
        recorded = finalised_days(spark, out).where(F.col("batch_id") < batch_id).select("trans_date")
        done = newly.groupBy("trans_date").agg(*figures).unionByName(overdue.join(recorded, "trans_date", "left_anti").groupBy("trans_date").agg(*figures))
    done.write.mode("overwrite").parquet(f"{out}/final/batch_id={batch_id}")


def start_daily_sales(
    spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str, files_per_batch: int | None = None
):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, out)

    stream = landing_stream(spark, landing, schema, files_per_batch)
    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_sales(spark: SparkSession, out: str) -> DataFrame:
    """Per day: on-time sales (0 if none), on-time lines and late rows, over all committed batches."""
    parts = spark.read.schema(PARTIALS).parquet(f"{out}/partials")
    return parts.groupBy("trans_date").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM).alias("sales"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )


def finalised_days(spark: SparkSession, out: str) -> DataFrame:
    """Days whose lateness allowance has passed, with their final on-time sales and lines."""
    path = f"{out}/final"
    if not table_exists(spark, path):
        return spark.createDataFrame([], FINAL)
    return spark.read.schema(FINAL).parquet(path)


def daily_sales_until_caught_up(
    spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    run_available(start_daily_sales(spark, landing, schema, out, checkpoint, files_per_batch))
    return daily_sales(spark, out)

"""Continuous ingest of order lines into the trans_date-partitioned warehouse table.

The Parquet file sink records every committed batch in its metadata log
next to the data and the source's progress in the checkpoint, so a stopped
and restarted query neither loses nor repeats a file: readers of the table
see exactly the committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhouse.streaming.common import landing_stream, run_available


def start_ingest(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    partition_col: str = "trans_date",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    rows = landing_stream(spark, landing, schema, files_per_batch)
    data_cols = [c for c in rows.columns if c != partition_col]
    writer = (
        rows.select(*data_cols, partition_col)
        .writeStream.format("parquet")
        .partitionBy(partition_col)
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_until_caught_up(
    spark: SparkSession, landing: str, schema: T.StructType, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process everything that has landed, then return the table as readers see it."""
    run_available(start_ingest(spark, landing, schema, target, checkpoint, files_per_batch=files_per_batch))
    return spark.read.parquet(target)

"""Warehouse scans: whole tables and closed ranges of date partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import in_closed_range


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def partition_range_scan(
    spark: SparkSession,
    path: str,
    partition_col: str,
    lo: dt.date | None,
    hi: dt.date | None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rows of the partitions with lo <= day <= hi; other partitions are pruned, not read.

    NULL dates never qualify (unless both bounds are NULL), and lo > hi gives
    no rows. The condition is on the partition column only, so it plans as
    ``PartitionFilters`` on the scan.
    """
    df = parquet_scan(spark, path, schema)
    if lo is not None and hi is not None and lo > hi:
        return df.where(F.lit(False))
    return df.where(in_closed_range(partition_col, lo, hi))

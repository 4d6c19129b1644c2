"""Merging the small files that streams and repeated appends leave in partitioned tables.

Partitions with too many files, or too few for their rows, are copied in the
right number of files and then replaced from the copy. Spark moves a finished
partition into place as a whole, so after a stop each one is the old one, the
new one, or missing for the moment between the two; the next run puts missing
ones back from the copy. A small log says which copies are settled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.sinks.warehouse import table_exists


def partition_files(spark: SparkSession, path: str, col: str, schema: T.StructType) -> DataFrame:
    """(col, rows, files) of each partition, from the files' own row counts and names."""
    files = spark.read.schema(schema).parquet(path).select(col, F.col("_metadata.file_path").alias("file"))
    return files.groupBy(col, "file").agg(F.count(F.lit(1)).alias("rows")).groupBy(col).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def _replace(rows: DataFrame, path: str, col: str, parts: list[tuple]) -> None:
    """Replace the partitions of ``parts``, (value, number of files), each written by as many tasks as it has files."""
    first, table = 0, []
    for value, files in parts:
        table.append((value, files, first))
        first += files
    spark = rows.sparkSession
    plan = spark.createDataFrame(table, T.StructType([T.StructField("_value", rows.schema[col].dataType), T.StructField("_files", T.IntegerType()), T.StructField("_first", T.IntegerType())]))
    dealt = rows.withColumn("_row", F.col("_metadata.row_index")).join(F.broadcast(plan), F.col(col).eqNullSafe(F.col("_value")))  # one row per partition
    task = (F.col("_first") + F.pmod("_row", "_files")).cast("int")
    dealt.repartitionById(first, task).select(*[c for c in rows.columns if c != col], col).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(col).parquet(path)


def _settle(spark: SparkSession, path: str, col: str, schema: T.StructType, copies: str, log: str) -> None:
    """Put back partitions that a stopped run left missing."""
    if not table_exists(spark, copies):
        return
    copied = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(copies)
    if table_exists(spark, log):
        copied = copied.join(F.broadcast(spark.read.schema("run string").parquet(log)), "run", "left_anti")
    runs = [r[0] for r in copied.select("run").distinct().collect()]
    for run in runs:
        copy = f"{copies}/run={run}"
        held = {r[0] for r in spark.read.schema(schema).parquet(path).select(col).distinct().collect()}
        missing = [(r[col], r["files"]) for r in partition_files(spark, copy, col, schema).collect() if r[col] not in held]
        if missing:
            _replace(spark.read.schema(schema).parquet(copy), path, col, missing)
        spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(log)


def compact_partitions(spark: SparkSession, path: str, col: str, schema: T.StructType, rows_per_file: int = 4_000_000) -> DataFrame:
    """Leave each partition with one file per started ``rows_per_file`` rows: (col, rows, files_before, files_after).

    Partitions that have the right number of files are not touched, so a
    second run writes nothing. Nothing else may write to the table meanwhile,
    nor between a stopped run and the next one. Copies are kept in
    ``<path>_copies`` until a retention rule removes them.
    """
    path = path.rstrip("/")
    copies, log = f"{path}_copies", f"{path}_copies_settled"
    _settle(spark, path, col, schema, copies, log)
    before = partition_files(spark, path, col, schema).collect()  # one row per day
    wanted = {r[col]: -(-r["rows"] // rows_per_file) for r in before}
    parts = [(r[col], wanted[r[col]]) for r in before if r["files"] != wanted[r[col]]]
    if parts:
        run = uuid.uuid4().hex
        days = [value for value, _ in parts if value is not None]
        chosen = F.col(col).isin(days)
        if len(days) < len(parts):
            chosen = chosen | F.col(col).isNull()
        _replace(spark.read.schema(schema).parquet(path).where(chosen), f"{copies}/run={run}", col, parts)
        _replace(spark.read.schema(schema).parquet(f"{copies}/run={run}"), path, col, parts)
        spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(log)
    after = partition_files(spark, path, col, schema).withColumnRenamed("files", "files_after")
    earlier = spark.createDataFrame([(r[col], r["files"]) for r in before], T.StructType([T.StructField("_value", schema[col].dataType), T.StructField("files_before", T.LongType())]))
    return after.join(F.broadcast(earlier), F.col(col).eqNullSafe(F.col("_value"))).select(col, "rows", "files_before", "files_after")

"""Warehouse writers over Parquet folders.

Every partitioned write asks for a rebalance on the partition column, so
adaptive execution splits a hot day (the sales peak) over several tasks and
merges quiet days into few files, instead of one task per day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import in_closed_range


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def partition_last(df: DataFrame, partition_col: str) -> DataFrame:
    """The data columns in their order, then the partition column."""
    data_cols = [c for c in df.columns if c != partition_col]
    return df.select(*data_cols, partition_col)


def load_overwrite(df: DataFrame, path: str) -> None:
    """Full refresh of an unpartitioned table (Snappy Parquet)."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def load_append(df: DataFrame, path: str) -> None:
    """Append to an unpartitioned table; earlier contents stay."""
    df.write.mode("append").option("compression", "snappy").parquet(path)


def _partitioned_writer(df: DataFrame, partition_col: str):
    return partition_last(df, partition_col).hint("rebalance", partition_col).write.partitionBy(partition_col)


def load_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "replace") -> None:
    """Write every row to the partition its value names (NULL to the NULL partition).

    ``replace`` makes the table equal to ``df`` however often it runs;
    ``append`` adds the rows to what is there.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    writer = _partitioned_writer(df, partition_col)
    if mode == "replace":
        # a full replace, whatever the session's partition overwrite mode says
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    else:
        writer.mode("append").parquet(path)


def load_static_partition(df: DataFrame, path: str, partition_col: str, value: dt.date) -> None:
    """Append all rows to the one partition ``partition_col = value``, whatever their own value."""
    tagged = df.drop(partition_col) if partition_col in df.columns else df
    tagged = tagged.withColumn(partition_col, F.lit(value))
    _partitioned_writer(tagged, partition_col).mode("append").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` (checked through the Hadoop file system of the path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _sql_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _empty_partitions(
    spark: SparkSession, path: str, schema: T.StructType, partition_col: str, days: list[dt.date]
) -> None:
    """Overwrite each named partition with no rows, which removes it.

    This is the static ``INSERT OVERWRITE ... PARTITION`` of SQL, run through
    a temporary view over the table's folder, so Spark's own file commit
    protocol does the replacing.
    """
    view = f"_tallyhouse_target_{uuid.uuid4().hex[:8]}"
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TEMPORARY VIEW {view} ({_sql_columns(schema)}) USING parquet OPTIONS (path '{quoted}')")
    data_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name != partition_col)
    try:
        for day in days:
            spark.sql(
                f"INSERT OVERWRITE TABLE {view} PARTITION (`{partition_col}` = DATE'{day.isoformat()}') "
                f"SELECT {data_cols} WHERE false"
            )
    finally:
        spark.catalog.dropTempView(view)


def replace_partition_range(
    df: DataFrame,
    path: str,
    partition_col: str,
    lo: dt.date | None,
    hi: dt.date | None,
) -> list[dt.date]:
    """Replace the partitions whose day lies in [lo, hi] with ``df``'s rows of those days.

    Days with incoming rows are rewritten by dynamic partition overwrite, and
    the write itself reports which these are, so ``df`` is computed once.
    Days in the range that the table holds but the input no longer has are
    emptied afterwards, so the range ends up exactly equal to the input.
    Partitions outside the range are never touched. Returns the emptied days.
    With both bounds NULL the whole table is replaced.
    """
    spark = df.sparkSession
    if lo is None and hi is None:
        load_partitioned(df, path, partition_col, "replace")
        return []
    rows = partition_last(df.where(in_closed_range(partition_col, lo, hi)), partition_col)
    existed = table_exists(spark, path)
    landed = Observation()
    (
        rows.observe(landed, F.collect_set(partition_col).alias("days"))
        .hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    if not existed:
        return []
    schema = rows.schema
    held = spark.read.schema(schema).parquet(path).where(in_closed_range(partition_col, lo, hi)).select(partition_col)
    stale = sorted({r[0] for r in held.distinct().collect()} - set(landed.get["days"]))  # a value per day of the range
    if stale:
        _empty_partitions(spark, path, schema, partition_col, stale)
    return stale


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A warehouse table read back; with a schema, partition columns keep the declared type."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def publish_mart(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    lo: dt.date | None,
    hi: dt.date | None,
    partition_col: str = "trans_date",
) -> None:
    """Publish a mart's rows for [lo, hi]: cast by name to the declared types, replace those days."""
    replace_partition_range(bind_by_name(df, schema), path, partition_col, lo, hi)


def materialize(df: DataFrame, name: str, path: str) -> DataFrame:
    """Drop and recreate a physical table from its defining query; returns the table."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def audit_append(results: DataFrame, path: str, run_label: int | None = None) -> DataFrame:
    """Append reconciliation results to the audit history, stamped with this run's time."""
    stamped = results.withColumn("checked_at", F.current_timestamp())
    if run_label is not None:
        stamped = stamped.select(F.lit(run_label).cast("int").alias("run"), *stamped.columns)
    stamped.write.mode("append").parquet(path)
    return stamped

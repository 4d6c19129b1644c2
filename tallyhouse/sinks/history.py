"""A dimension table that keeps every version of its rows, taken in from full extracts.

Each extract adds one folder with what it changed: versions it opened, and
versions it closed with their last day. Nothing is rewritten, and an extract
taken in again replaces its own folder with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.sinks.warehouse import table_exists

TAKEN_IN = "taken_in"


def _changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    days = [T.StructField(c, T.DateType()) for c in ("valid_from", "valid_to", TAKEN_IN)]
    full = T.StructType([*schema.fields, *days])
    return spark.read.schema(full).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], full)


def _versions(changes: DataFrame) -> DataFrame:
    columns = [c for c in changes.columns if c not in ("valid_to", TAKEN_IN)]
    return changes.groupBy(*columns).agg(F.max("valid_to").alias("valid_to"))


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to``, the last day; NULL while a version is current."""
    return _versions(_changes(spark, path, schema))


def take_in(extract: DataFrame, path: str, key: str, day: dt.date) -> None:
    """Bring the history at ``path`` up to date with the full extract of ``day``.

    A row that differs from its current version in any column (exact text,
    NULL equal to NULL) closes it and opens a new one; a row that is missing
    closes it. ``key`` must be unique in the extract and not NULL. Extracts
    come in the order of their days; an earlier one than the last is refused.
    """
    spark, columns = extract.sparkSession, extract.columns
    changes = _changes(spark, path, extract.schema)
    latest = changes.agg(F.max(TAKEN_IN)).first()[0]
    if latest is not None and latest > day:
        raise ValueError(f"the history already holds the extract of {latest}")
    current = _versions(changes.where(F.col(TAKEN_IN) < F.lit(day))).where("valid_to is null")
    old = current.select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"), "valid_from")
    new = extract.select(F.col(key).alias("_key"), F.struct(*columns).alias("_new"))
    differing = old.join(new, "_key", "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    closed = F.when(F.col("_old").isNotNull(), F.struct(F.col("_old").alias("row"), "valid_from", F.lit(day - dt.timedelta(days=1)).alias("valid_to")))
    opened = F.when(F.col("_new").isNotNull(), F.struct(F.col("_new").alias("row"), F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    found = differing.select(F.explode(F.array_compact(F.array(closed, opened))).alias("version"))
    found.select("version.row.*", "version.valid_from", "version.valid_to").write.mode("overwrite").parquet(f"{path.rstrip('/')}/{TAKEN_IN}={day}")

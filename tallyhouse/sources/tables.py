"""Read the source tables of the shop database from a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, read with its declared schema.

    The explicit schema skips schema inference and makes the scan fail fast
    if an extract arrives with other column types.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


class SourceTables:
    """Lazy attribute access to the source tables under one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return read_source(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

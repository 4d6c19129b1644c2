"""Reading the corpus tables and cutting Arrow batches to a bounded size."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 18  # of 64 bits, a fixed size whatever the corpus


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; every executor has that folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def set_aside(df: DataFrame, *used: str) -> Column:
    """All columns but the ``used`` ones in one, ``others``, so that no name of theirs meets one an operator makes."""
    rest = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return (F.struct(*rest) if rest else F.lit(None)).alias("others")


def likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose doc_id is not in ``wanted``, so that a join need not shuffle their texts.

    Every wanted doc_id sets one bit of a filter, broadcast as at most
    FILTER_WORDS rows. The fuller it is, the more other rows pass; wanted
    ones always do.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_WORDS))
    word, bit = F.shiftright("place", 6).alias("word"), F.expr("cast(place % 64 as int)").alias("bit")
    bits = wanted.select(place.alias("place")).select(word, bit).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    placed = docs.withColumn("place", place).select(*docs.columns, word, bit)
    return placed.join(F.broadcast(bits), "word").where("getbit(bits, bit) = 1").select(*docs.columns)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds at most ``max_bytes``, or one row.

    Spark bounds batches by rows; texts differ in length by orders of
    magnitude, and the arrays made from them should not.
    """
    for batch in batches:
        total = start = 0
        for i, n in enumerate(pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()):
            if total and total + n > max_bytes:
                yield batch.slice(start, i - start)
                total, start = 0, i
            total += n
        if batch.num_rows > start:
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

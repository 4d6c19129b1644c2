"""Exact global positions without funnelling every row through one task.

A window function without ``partitionBy`` sorts the whole input in a single
task. Here the rows are range-partitioned and sorted by the key in
parallel; each partition's row count (one number per partition) gives its
offset, and a row's position is its partition's offset plus its index
inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1..N in the total order ``order`` (which must break all ties)."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = ranged.select(
        "*",
        F.shiftright("_mid", 33).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_idx"),
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # one row per partition of the sort: a small table, safe to broadcast
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("long"))
        .drop("_mid", "_pid", "_idx", "_offset")
    )

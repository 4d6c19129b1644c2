"""Emit an event each time a re-sent version of an order line changes its normalised status.

Per-line state (the latest version's time and status) lives in a Parquet
table kept in ranges of line ids, and every micro-batch is handled
with DataFrame operations only:

1. the batch's distinct versions meet the state of the lines they touch;
2. versions not newer than the stored one are dropped (repeats of a version
   already seen), the rest are ordered per line and compared with the
   previous status (NULL counts as a value);
3. the events are written under the batch's id, replacing an earlier
   attempt of the same batch;
4. the touched lines' state is rewritten, keeping also the state from
   before this batch, so a replayed batch sees the same starting point and
   emits the same events.

A restarted query therefore emits no duplicates, and the result does not
depend on how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.status import clean_status
from tallyhouse.session import ensure_checkpoint_dir
from tallyhouse.sinks.keyed import BUCKET_COL, BUCKET_KEYS, bucket_of, read_buckets, replace_buckets, with_bucket
from tallyhouse.sinks.warehouse import table_exists
from tallyhouse.streaming.common import landing_stream, run_available

EVENT_SCHEMA = "order_item_id long, order_id long, previous_status string, new_status string, changed_at timestamp_ntz"

STATE_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("last_at", T.TimestampNTZType()),
        T.StructField("last_status", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("before_at", T.TimestampNTZType()),
        T.StructField("before_status", T.StringType()),
        T.StructField("before_exists", T.BooleanType()),
    ]
)


def _previous_state(spark: SparkSession, state_path: str, touched: DataFrame, batch_id: int, bucket_keys: int) -> DataFrame:
    """(order_item_id, p_at, p_status, p_exists): each touched line's state before this batch."""
    if not table_exists(spark, state_path):
        return touched.select(
            "order_item_id",
            F.lit(None).cast("timestamp_ntz").alias("p_at"),
            F.lit(None).cast("string").alias("p_status"),
            F.lit(False).alias("p_exists"),
        ).where(F.lit(False))
    state = read_buckets(spark, state_path, STATE_SCHEMA, touched.withColumn(BUCKET_COL, bucket_of("order_item_id", bucket_keys)))
    mine = F.col("batch_id") == F.lit(batch_id)
    return state.join(touched, "order_item_id", "left_semi").select(
        "order_item_id",
        F.when(mine, F.col("before_at")).otherwise(F.col("last_at")).alias("p_at"),
        F.when(mine, F.col("before_status")).otherwise(F.col("last_status")).alias("p_status"),
        F.when(mine, F.col("before_exists")).otherwise(F.lit(True)).alias("p_exists"),
    )


def process_batch(batch: DataFrame, batch_id: int, out: str, state_path: str, bucket_keys: int = BUCKET_KEYS) -> None:
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    versions = batch.select(
        "order_item_id", "updated_at", "order_id", clean_status("order_status").alias("status")
    ).dropDuplicates(["order_item_id", "updated_at"])
    touched = versions.select("order_item_id").distinct()
    prev = _previous_state(spark, state_path, touched, batch_id, bucket_keys)
    fresh = versions.join(prev, "order_item_id", "left").where(
        F.col("p_at").isNull() | (F.col("updated_at") > F.col("p_at"))
    )
    w = Window.partitionBy("order_item_id").orderBy("updated_at")
    ordered = fresh.withColumn("rn", F.row_number().over(w)).withColumn("lag_status", F.lag("status").over(w))
    before = F.when(F.col("rn") == 1, F.col("p_status")).otherwise(F.col("lag_status"))
    has_before = (F.col("rn") > 1) | F.coalesce(F.col("p_exists"), F.lit(False))
    ordered = ordered.checkpoint(eager=True)
    events = ordered.where(has_before & ~F.col("status").eqNullSafe(before)).select(
        "order_item_id",
        "order_id",
        before.alias("previous_status"),
        F.col("status").alias("new_status"),
        F.col("updated_at").alias("changed_at"),
    )
    events.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    latest = ordered.groupBy("order_item_id").agg(
        F.max_by(F.struct("updated_at", "status", "p_at", "p_status", "p_exists"), "updated_at").alias("r")
    )
    new_state = latest.select(
        "order_item_id",
        F.col("r.updated_at").alias("last_at"),
        F.col("r.status").alias("last_status"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.col("r.p_at").alias("before_at"),
        F.col("r.p_status").alias("before_status"),
        F.coalesce(F.col("r.p_exists"), F.lit(False)).alias("before_exists"),
        bucket_of("order_item_id", bucket_keys).alias(BUCKET_COL),
    )
    if table_exists(spark, state_path):
        kept = read_buckets(spark, state_path, STATE_SCHEMA, new_state).join(new_state.select("order_item_id"), "order_item_id", "left_anti")
        new_state = kept.select(*with_bucket(STATE_SCHEMA).names).unionByName(new_state).checkpoint(eager=True)
    replace_buckets(new_state.select(*with_bucket(STATE_SCHEMA).names), state_path)


def start_status_changes(
    spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str, files_per_batch: int | None = None
):
    state_path = f"{out}/_state"
    events_path = f"{out}/events"

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, events_path, state_path)

    stream = landing_stream(spark, landing, schema, files_per_batch)
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_events(spark: SparkSession, out: str) -> DataFrame:
    events_path = f"{out}/events"
    if not table_exists(spark, events_path):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.parquet(events_path).select("order_item_id", "order_id", "previous_status", "new_status", "changed_at")


def status_changes_until_caught_up(
    spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    run_available(start_status_changes(spark, landing, schema, out, checkpoint, files_per_batch))
    return read_events(spark, out)

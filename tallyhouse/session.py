"""Session set-up and the shared folder that jobs write their tables to.

Jobs never pick a machine-local folder on their own: intermediate and
warehouse tables go under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting
(a laptop or a test) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tallyhouse", master: str | None = None, cores: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    Adaptive execution stays on so Spark coalesces small shuffle partitions,
    splits skewed join partitions (one product holds a tenth of all lines) and
    turns joins into broadcasts when a side proves small at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is None and cores is not None:
        master = f"local[{cores}]"
    if master is not None:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master is not None and master.startswith("local"):
        # one machine: as many shuffle partitions as cores (adaptive execution
        # coalesces further), and listing day folders from the driver beats a
        # distributed listing job; cluster sessions keep their own settings
        shuffle_parts = os.environ.get("TALLYHOUSE_SHUFFLE_PARTITIONS", str(cores or 8))
        builder = builder.config("spark.sql.shuffle.partitions", shuffle_parts).config(
            "spark.sql.sources.parallelPartitionDiscovery.threshold", "100000"
        )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder, which is then also set as the checkpoint folder; a
    cluster session without it is an error, because a folder on one machine
    is not visible to the executors of another.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="tallyhouse-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name no earlier run has used, under the shared work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a table in the shared folder, and read from there.

    This cuts the lineage as ``checkpoint()`` does and survives lost
    executors. It also gives the planner the table's true size; in a loop,
    checkpointed frames carry size estimates that multiply with every join.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session helpers: a sensible local session and the shared work folder.

Jobs that write tables (loads, upserts, rebuilds, streaming checkpoints) place
their output under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Nothing is written to a machine-local folder unless
the caller configured the session that way.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "bowser", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
        # small local files: cheaper split opening gives every core a share of one file's row groups
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
        # list partition folders on the driver: a listing job costs more than it saves locally
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.  A
    session on a ``local[...]`` master, where every task runs on this machine,
    gets a fresh scratch folder when neither is set; on a cluster an unset
    folder is an error, since executors could not see a machine-local one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="bowser-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/DataFrame checkpoints go to the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "bowser", f"{purpose}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df`` read back from a written table, for plans that use them more than once."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

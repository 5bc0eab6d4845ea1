"""Session helpers: table reading, shared scratch space and size checks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only when a count shows it holds at most this
# many rows; larger sides take a shuffle join instead.
BROADCAST_ROW_LIMIT = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and runs in local mode (tests, a laptop), a
    fresh folder is made and registered so that later checkpoints and scratch
    tables use it. On a cluster the setting is required: a machine-local
    folder would not survive the loss of the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        root = tempfile.mkdtemp(prefix="stancekit-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Cuts lineage so that later stages restart from stored data after an
    executor loss, and lets one result feed several jobs.
    """
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    ``rows`` is a known upper bound on the side's row count (a size cap the
    side was built under); without one the side is counted.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy row-wise work.

    Large inputs already arrive in many splits and pass through unchanged; an
    input with fewer partitions than the default parallelism (one small file,
    one row group) is repartitioned so the work does not run in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df

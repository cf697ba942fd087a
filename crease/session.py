"""Session helpers: where jobs write their tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so a rerun
never overwrites or deletes earlier output.  Only a local session without
that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally when unset."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on {master}")
        base = tempfile.mkdtemp(prefix="crease-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base.rstrip('/')}/rdd-checkpoints")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write Parquet to a fresh path and return the table read back (lineage cut).

    Shuffle files of the write are removed once it is done, not only when memory is next
    cleaned up, so that a job of many steps holds those of one step at a time."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.parquet(path)


@contextmanager
def reused(*frames: DataFrame):
    """Persist frames that several branches of one job read, and release them afterwards.

    Lost cached blocks are rebuilt from lineage, so this is safe when
    executors go away.  Jobs using it write their result before leaving the
    block, so nothing returned depends on the cache.
    """
    kept = [f.persist(StorageLevel.MEMORY_AND_DISK) for f in frames]
    try:
        yield kept
    finally:
        for f in kept:
            f.unpersist()

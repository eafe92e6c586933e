"""Session and shared-storage helpers.

Jobs that must survive lost executors cut lineage by writing to the shared
folder the cluster names in ``spark.checkpoint.dir``.  That setting is read from
the session; only a local session without one gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "shelfwise", master: str | None = None, shuffle_partitions: int | None = None):
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # With adaptive execution, a union of inputs that are dealt alike may wrongly count as dealt so too.
        .config("spark.sql.unionOutputPartitioning", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A local session without one gets a fresh private folder (as in tests); a
    cluster session without one is an error, since machine-local folders are
    not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write work tables")
    folder = tempfile.mkdtemp(prefix="shelfwise-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + f"/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The filesystem path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def work_table(df, label: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts lineage like ``checkpoint()``, but the result is a Parquet scan, so
    later plans still prune columns and push filters into it."""
    spark = df.sparkSession
    path = fresh_work_dir(spark, label)
    df.write.parquet(path)
    table = spark.read.parquet(path)
    table._work_path = path
    return table


def discard(*tables) -> None:
    """Delete tables that ``work_table`` has returned, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table._work_path)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

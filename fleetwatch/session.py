"""Session settings and the shared scratch folder.

Jobs that write tables, topics or checkpoints and then read them back use a fresh folder under
the cluster's shared checkpoint directory (``spark.checkpoint.dir``). On a cluster that setting
names storage every executor can reach; it is only filled in here when it is unset, as in a
local test session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "fleetwatch") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and a checkpoint directory.

    Master and shuffle partitions are left to ``spark-submit`` and the cluster unless given.
    """
    given = {"spark.master": master, "spark.sql.shuffle.partitions": shuffle_partitions}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={key: str(value) for key, value in given.items() if value is not None})
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory, creating a local one only when none is configured."""
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote (Spark Connect) session: the setting alone
    current = spark.conf.get(CHECKPOINT_CONF, None) or (context.getCheckpointDir() if context else None)
    if not current:
        if context is not None and not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="fleetwatch-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared checkpoint directory, removed when the application ends."""
    path = os.path.join(ensure_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Hadoop remembers a folder for removal only if it exists at the time.
    system.mkdirs(folder)
    system.deleteOnExit(folder)
    system.delete(folder, False)
    return path


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (file-system metadata only, no data read)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def size_shuffles(spark: SparkSession, source_bytes: int, target_partition_bytes: int = 128 << 20) -> int:
    """Size shuffles for an input of ``source_bytes``.

    Adaptive execution starts from enough partitions for each to hold about
    ``target_partition_bytes`` of input (never fewer than the cluster's cores), then merges the
    small ones after measuring them, and splits skewed join partitions. Scan splits are kept at
    the same target size so that decoding tasks fit in executor memory.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = max(cores, -(-source_bytes // target_partition_bytes))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_partition_bytes))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return partitions

"""Session helpers: where jobs put their outputs, checkpoints and stream state.

Everything a job writes goes below one shared root folder. That root is the session's
``spark.checkpoint.dir`` (the folder the cluster shares with every executor). When the setting is
missing and Spark runs in local mode, a private folder is created and registered as the checkpoint
directory; on a cluster a missing setting is an error, because a machine-local folder would not be
visible to the executors and checkpoints written there would not survive the loss of a node.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Most partitions a small table's split is spread into (see ``read_table``).
SPREAD_FACTOR = 16


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder of the session, registering it as the checkpoint directory."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="tessera-")
        else:
            raise ValueError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster; jobs keep outputs and checkpoints there"
            )
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unused folder path below the shared root, e.g. ``<root>/outputs/<name>/<run id>``.

    The folder is not created; writers create it. Each call returns a different path, so two runs
    of the same job never overwrite each other.
    """
    run_id = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return f"{shared_root(spark)}/{kind}/{name}/{run_id}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that the cluster knows is a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True):
    """Read one Parquet table of a data folder.

    A table stored as fewer splits than the cluster has cores (one small file, say) is spread with a
    round-robin repartition over up to ``SPREAD_FACTOR`` partitions per split (at most one per core),
    so per-row work such as tokenizing runs in parallel. Large tables already have more splits than
    cores and are read as they are, without a shuffle.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
        if splits < cores:
            df = df.repartition(min(cores, max(splits, 1) * SPREAD_FACTOR))
    return df

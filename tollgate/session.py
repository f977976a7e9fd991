"""Session helpers: the shared work folder and session settings the jobs rely on."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local session, a fresh folder is made and
    registered; on a cluster the setting is required, since a machine-local
    folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tollgate-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work folder, for one run's outputs."""
    return f"{checkpoint_root(spark)}/tollgate/{label}/{uuid.uuid4().hex}"


def table_version(spark: SparkSession, paths: list[str]) -> str:
    """A short text that stays the same as long as the files at these paths do: their names, sizes and times."""
    files = []
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        found = fs.listStatus(path) if fs.exists(path) else []
        files += [f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in found]
    return hashlib.md5("\n".join(sorted(files)).encode()).hexdigest()


def lasting_dir(spark: SparkSession, label: str, key: str) -> str:
    """The folder under the shared work folder that holds the outputs of one job for one key, run after run."""
    return f"{checkpoint_root(spark)}/tollgate/{label}/{hashlib.md5(key.encode()).hexdigest()}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the actions run inside; the earlier ones return afterwards."""
    earlier = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in earlier.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# For jobs whose tasks hold their rows, to group or sort them.  Trip records take
# ten times the space in memory that they take in files, so such tasks get less
# to read, and there are more of them.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


# Session settings for large inputs (hundreds of terabytes on a large cluster).
# Scans: 256 MiB splits keep a task's decoded batch well inside executor memory
# while keeping the task count near input / 256 MiB.  Shuffles: the audit's
# aggregations are partial + final and its joins meet bounded lookups, so most
# exchanges carry small partial results; adaptive execution coalesces those
# into few partitions, and splits a skewed partition of a shuffled join.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_scale_settings(spark: SparkSession) -> dict[str, str]:
    """Set each of ``SCALE_SETTINGS`` the application was not launched with.

    Settings given at launch (``--conf`` or the builder) win.  Returns what
    was set.
    """
    launched = spark.sparkContext.getConf()
    applied = {}
    for key, value in SCALE_SETTINGS.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied

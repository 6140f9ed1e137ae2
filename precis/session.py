"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from zlib import crc32

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "precis",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs are designed for.

    AQE re-plans joins from measured sizes and splits skewed partitions; the
    session time zone is UTC because every timestamp of the data is UTC.
    Settings already present on a running session are not changed.  Without
    ``shuffle_partitions`` the cluster's own setting holds; adaptive execution
    merges small partitions but cannot add any, so set it for the largest input.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # streaming state (one entry per student for the upsert) lives in
               # RocksDB on local disk, checkpointed, instead of the JVM heap
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, checkpoints and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh folder of its own
    (on one machine the local disk is the shared disk); a cluster session
    without it is an error, because executors could not see a local folder.
    """
    conf = spark.conf.get(CHECKPOINT_KEY, None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
    path = tempfile.mkdtemp(prefix="precis-work-")
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output below the work folder."""
    return "/".join([work_dir(spark), *parts])


def run_path(spark: SparkSession, root: str, name: str) -> str:
    """A new path for the table ``name`` derived from the folder ``root``.

    Every call gives another path, so a later run, or a run on another
    folder, never replaces files that an earlier result still reads.
    """
    return output_path(spark, name, source_tag(root), f"run={uuid.uuid4().hex}")


def source_tag(root: str) -> str:
    """A folder-name-safe tag of an input folder, so outputs of different inputs stay apart."""
    name = "".join(c if c.isalnum() else "_" for c in root.strip("/"))
    return f"src={name}-{crc32(root.strip('/').encode()):08x}"

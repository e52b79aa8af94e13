"""Session helpers: a tuned local or cluster session and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Whether a query's shuffle files are removed as soon as it has run.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "ratingrift",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and Arrow transfers enabled.

    ``master`` is left to the launcher when None (spark-submit on a cluster).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Small passes with Python tasks, as in boosting, take half the time without TCP between Spark and Python.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """The session's setting ``key`` is ``value`` for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The folder that driver and executors share: the configured checkpoint folder, else one for temporary
    files on the session's default file system."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # Spark keeps an application's checkpoints in a folder of their own inside the one it was given.
        return current.rstrip("/").rpartition("/")[0]
    fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
    return fs.makeQualified(sc._jvm.org.apache.hadoop.fs.Path("/tmp/ratingrift")).toString()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The application's checkpoint folder, set from ``shared_dir`` if none is set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def _tag(root: str) -> str:
    return hashlib.md5(root.encode("utf-8")).hexdigest()[:12]


def scratch_path(spark: SparkSession, name: str, root: str = "") -> str:
    """A shared folder for tables a job writes for itself, separate per application, job name and input folder."""
    return f"{shared_dir(spark)}/tables/{spark.sparkContext.applicationId}/{_tag(root)}/{name}"


def state_path(spark: SparkSession, name: str, root: str) -> str:
    """A shared folder for a stream's table and progress: the same in every application, so that a later one goes on."""
    return f"{shared_dir(spark)}/streams/{_tag(root)}/{name}"

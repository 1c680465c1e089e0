"""Spark session settings that the jobs are tuned for."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "markstar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    On a cluster leave ``master`` as None so spark-submit decides.  Shuffle
    partitions default to Spark's own value; adaptive execution coalesces small
    partitions and splits skewed ones at run time (one subject holds about a tenth
    of all marks, and any key may hold far more).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streams that drop repeated marks keep one key per mark: on disk, with small checkpoints.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write: the session's ``spark.sql.warehouse.dir``.

    On a cluster this is the shared warehouse location; tests point it at a
    fresh scratch folder.  The location keeps its scheme, so it never moves to another
    file system.
    """
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset (a local
    session) a ``_checkpoints`` folder inside the warehouse is used instead.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return path or os.path.join(warehouse_dir(spark), "_checkpoints")


def work_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder under the checkpoint directory for one job's checkpoints or lineage cuts.

    ``key`` (for example the job's output folder) names it, so a restarted job finds
    the same folder again.
    """
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), "markstar", purpose, digest)

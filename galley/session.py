"""Spark session defaults and the shared work folder used for checkpoints and documents."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "galley", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for this library.

    Adaptive execution stays on so that shuffles are coalesced and skewed joins split at run
    time; the session time zone is UTC because every timestamp in the inputs is UTC; the web UI
    is off because batch jobs have no use for it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads the session's checkpoint directory (set by ``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). A machine-local fallback would break on a cluster, so a
    missing setting is an error.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by all of its executors.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="galley-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/galley-{name}-{uuid.uuid4().hex}"

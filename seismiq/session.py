"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session zone, adaptive execution with skew
# handling, Arrow for pandas exchange.  Partition counts are left to the
# cluster; tests lower them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (record keys seen, per-id aggregates) grows with the topic:
    # keep it in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "seismiq", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming checkpoints, cut lineage and job outputs live below it, so that
    they survive the loss of any executor.  It is read from the session:
    ``spark.checkpoint.dir`` or the context's checkpoint directory.  Where
    neither is set, a local session gets a temporary folder of its own, and a
    cluster's session is refused, since its executors share no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="seismiq-work-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the work root for one named job and input."""
    return "/".join([work_root(spark), "seismiq", *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return job_folder(spark, job, "run-" + uuid.uuid4().hex)

"""Spark session settings and the shared work folder.

Jobs that write (warehouse tables, ingest state, stream checkpoints) place
their files under the shared folder the cluster names in
``spark.checkpoint.dir``.  It is read from the session; only when it is unset
and Spark runs in local mode does the library pick a private temporary folder
(as tests do).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for this workload at any scale: adaptive execution
# (coalesces small shuffles, splits skewed join partitions, turns joins into
# broadcasts only when a measured stage is small), UTC session time so that
# date arithmetic never depends on the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "tillstar",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master=None`` leaves the master to the launcher (``spark-submit``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for job state and written tables.

    Reads ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  When neither is set, a local-mode
    session gets a private temporary folder, which is also registered as its
    checkpoint directory; a cluster session must configure the setting.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tillstar-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "tillstar", f"{purpose}-{uuid.uuid4().hex[:12]}")

"""Session settings and shared storage locations.

Jobs compute calendar values in UTC, so every entry point pins the session
time zone.  Jobs that write intermediate layers put them under a run folder
inside the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tierflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC; wall-clock and calendar columns assume it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written layers.

    It is the folder set by ``spark.checkpoint.dir`` (or
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    one gets a fresh temporary folder; a cluster session must name a
    shared folder, because a machine-local folder is not visible to every
    executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tierflow-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder path for one run of one job, under the storage root."""
    return f"{storage_root(spark)}/tierflow-runs/{label}-{uuid.uuid4().hex[:12]}"


def run_namespace(folder: str, label: str) -> str:
    """A catalog namespace private to the run that owns ``folder``."""
    return f"{label}_{folder.rsplit('-', 1)[-1]}"

"""Session settings and the shared working folder.

`build_session` is a convenience for tests and local runs.  On a cluster the
caller builds the session; `tune` only sets the SQL options that the jobs
rely on (AQE with skew handling, UTC session time) and never touches
resources.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SQL_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[8]", app: str = "starforge", shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs and tests; the web UI stays off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SQL_OPTIONS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tune(spark: SparkSession) -> SparkSession:
    """Apply the SQL options the jobs assume to an existing session."""
    for key, value in SQL_OPTIONS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Warehouse tables, state and checkpoints of the jobs live below it, so any
    executor can read what another wrote.  Only a local session without the
    setting gets a fresh private folder; a cluster session without it is an
    error, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not (spark.sparkContext.master or "").startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="starforge-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """The name of a fresh folder below the shared root for one job run; Spark makes it with the first write."""
    return f"{shared_root(spark).rstrip('/')}/starforge/{purpose}-{uuid.uuid4().hex[:12]}"

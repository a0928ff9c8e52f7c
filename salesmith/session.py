"""Session settings and shared output folders.

Jobs that write (published tables, checkpoints, quarantine files) put their
output under the cluster's shared checkpoint folder, named by the session
setting ``spark.checkpoint.dir``.  When that is unset, the warehouse folder is
used instead; both are shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", app_name: str = "salesmith", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions (a single large account or a
    best-selling product can hold a large share of all rows).  The session
    time zone is UTC so dates and timestamps never shift.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, honouring the configured folder.

    A session without a local SparkContext (a remote client) takes the folder
    from its ``spark.checkpoint.dir`` setting, which the server applies.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")

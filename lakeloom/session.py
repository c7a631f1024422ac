"""Session defaults and working locations.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage; a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "lakeloom") -> SparkSession:
    """A local session with the settings the library is tested with."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context).  Only a
    local-mode session without one gets a fresh temporary folder; a cluster
    session must name shared storage, so it is an error to have none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="lakeloom-checkpoints-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lakeloom/{name}-{uuid.uuid4().hex[:12]}"


def session_time_zone(spark: SparkSession) -> str:
    """The session's time zone (UTC when unset)."""
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"

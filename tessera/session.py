"""Session helpers: shared work folders and recommended settings.

Jobs that cut lineage (``DataFrame.checkpoint``), keep streaming checkpoints
or write side outputs need a folder every executor can reach.  On a cluster
that folder is the one named by ``spark.checkpoint.dir``; it is read from the
session and never replaced.  Only a local session without that setting gets a
fresh temporary folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and side outputs.

    Uses the context's checkpoint folder or ``spark.checkpoint.dir``.  When
    neither is set, a local session gets a new temporary folder; a cluster
    session raises, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below :func:`work_root` for one run of a job."""
    root = work_root(spark)
    return f"{root.rstrip('/')}/tessera/{purpose}/{uuid.uuid4().hex}"


def unique_name(prefix: str) -> str:
    """A view or table name that cannot collide with another call's."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tessera") -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark

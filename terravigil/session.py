"""Session settings and shared scratch space.

The library never hard-codes a session; callers pass theirs.  ``build_session``
is a convenience for scripts and tests.  ``work_dir`` hands out fresh folders
under the cluster's shared checkpoint directory, so jobs that must write
intermediate tables or streaming checkpoints do so on storage every executor
can see.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the operators are designed for.  ANSI mode may stay on: every
#: operator uses ``try_*`` forms where a plain one could raise.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "terravigil",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    The cluster names a shared folder in ``spark.checkpoint.dir``.  Only a
    local session without one gets a fresh private folder; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "so that checkpoints and scratch tables survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="terravigil-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint directory.

    Nothing is created until a writer uses it; each call gets its own path,
    so concurrent or repeated runs never overwrite each other.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/terravigil-work/{label}-{uuid.uuid4().hex[:12]}"

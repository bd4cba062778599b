"""Session settings the jobs rely on, and where they keep their own files.

Jobs that write (changelogs, stores, stream checkpoints) put their files in a
fresh folder under the shared folder named by ``spark.checkpoint.dir``, so
every executor and a restarted driver see them.  Only a local session without
that setting falls back to a new folder on the local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Minute floors, hour floors and ISO texts are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="edgetally-")
        spark.conf.set(CHECKPOINT_CONF, root)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run has used, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

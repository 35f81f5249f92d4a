"""Session settings and shared storage locations.

The library never picks a machine-local folder on a cluster: scratch output
(landing folders, raw tables written by a job run, streaming checkpoints) goes
under the shared folder the session names in ``spark.checkpoint.dir``.  Only
when that setting is missing and Spark runs in local mode (a laptop or a unit
test) does :func:`work_root` fall back to a fresh temporary folder and
register it as the checkpoint folder; on a cluster a missing setting is an
error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All feeds carry UTC instants; pin the session time zone so that date
    and hour extraction and ISO formatting never depend on the host."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return value
    return None


def work_root(spark: SparkSession) -> str:
    """Shared folder for this session's job output and stream checkpoints."""
    root = _configured_checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "jobs write their tables and stream checkpoints under it"
            )
        root = tempfile.mkdtemp(prefix="tickmart-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, empty, uniquely named folder path under :func:`work_root`.

    Each job run writes into its own folder, so nothing has to be cleared
    before a run and no run can see another run's files.
    """
    root = work_root(spark)
    return _join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, name)


def table_path(data_dir: str, name: str) -> str:
    """Path of one captured or landed table inside a data folder."""
    return _join(data_dir, f"{name}.parquet")

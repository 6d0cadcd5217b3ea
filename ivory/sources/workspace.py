"""Where jobs put the tables they write for themselves.

Jobs that must materialise data (a quarantine split, a partitioned table,
streaming state) write under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage. Each
call gets a fresh, uniquely named folder, so runs never touch each other's
files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    In local mode without one configured, a fresh temporary folder is set as
    the checkpoint directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ivory-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that write tables")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint directory for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under ``spark.checkpoint.dir`` and read it back.

    Later steps then read the written rows instead of computing them again, and
    a lost executor costs only the tasks it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Where jobs put tables and checkpoints they create for themselves.

Intermediate tables go to the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session, never invented), so that
every executor can reach them and they survive the loss of any one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run's table or checkpoint."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"

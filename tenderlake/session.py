"""Where jobs keep intermediate and published tables.

Jobs that cut lineage or publish tables write below the shared folder that the
cluster names in ``spark.checkpoint.dir``. The folder is read from the session,
never invented here, so the same code runs on a laptop and on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def publish_dir(spark: SparkSession) -> str:
    """Where tables and models are published for later sessions.

    ``spark.tenderlake.publish.dir`` names a lasting folder. Without it they go
    below the checkpoint folder, which Spark makes anew for each session.
    """
    lasting = spark.conf.get("spark.tenderlake.publish.dir", None)
    return lasting.rstrip("/") if lasting else shared_dir(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

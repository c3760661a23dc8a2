"""Session settings and shared storage locations.

The library never creates its own SparkSession: the caller owns it.  These
helpers read the settings a job depends on from the session it was given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry.  ``apply_recommended_conf``
# applies them only where the session has no value yet.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings that the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and store state below this folder, so it must be visible
    to every executor.  Where the setting is missing, the folder given to
    ``SparkContext.setCheckpointDir`` is used; without either, jobs fail.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
    root = root or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints and job state")
    return root.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/coinscope/{purpose}-{uuid.uuid4().hex}"

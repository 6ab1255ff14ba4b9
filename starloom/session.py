"""Session defaults and the shared work folder of a load."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every load relies on: naive timestamps and a UTC session zone, so
# that dates and key texts never depend on the machine's zone; adaptive
# execution, so that Spark picks join strategies and coalesces partitions from
# runtime sizes.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and stored tables.

    It is the folder named by ``spark.checkpoint.dir``. A load never falls
    back to a machine-local folder: on a cluster that would lose state when an
    executor goes away.
    """
    try:
        context = spark.sparkContext
    except Exception:  # a remote session has no local context; its settings still name the folder
        context = None
    if context is not None:
        checkpoint = context.getCheckpointDir()
        if checkpoint:
            return checkpoint.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for the load")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"

"""Session settings and the shared folder for checkpoints and run outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: adaptive execution re-plans joins
# from runtime sizes (a small side is broadcast only when it proves small) and
# splits skewed shuffle partitions; the session time zone is pinned because all
# stored timestamps carry no zone.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.speculation": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "facturo",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's settings; the web UI stays off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(JOB_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is read as it is.  Only
    when it is unset (a local session, as in tests) does the library name one,
    under the session's warehouse folder, and register it with the context.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        configured = warehouse.rstrip("/") + "/_checkpoints"
        if configured.startswith("file:"):
            configured = configured[len("file:"):]
        os.makedirs(configured, exist_ok=True)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs and stream checkpoints, in the shared folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

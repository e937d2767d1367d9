"""Session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder every executor can reach. On a
cluster that is the folder named in ``spark.checkpoint.dir``; it is read from the
session and never overridden. Only a local-mode session without one gets a private
scratch folder, so the library also works in a notebook or a test run.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution re-plans joins and partition
# counts from runtime sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_local_session(app_name: str = "shelfwise", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session for notebooks and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on (all are session-scoped SQL settings)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses the session's ``spark.checkpoint.dir``. A local-mode session without one gets a
    fresh private folder, which is then registered as its checkpoint folder. A cluster
    session without one is an error: a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="shelfwise-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job's outputs and state, keyed by the job and its inputs.

    It lies in the configured ``spark.checkpoint.dir`` itself. The folder that a session uses for
    its own checkpoints has a random part, so a later session would not find the state there.
    """
    key = hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p for p in inputs).encode()).hexdigest()[:12]
    root = (spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark)).rstrip("/")
    return f"{root}/shelfwise/{job}/{key}"

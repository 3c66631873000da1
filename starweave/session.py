"""Session settings and shared work folders.

Jobs never invent machine-local folders on a cluster: intermediate tables and
checkpoints go under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starweave",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh folder of its own, since there every task runs on this
    machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="starweave-")
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/starweave/{purpose}-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df, purpose: str = "stage"):
    """Cut lineage by writing ``df`` as Parquet under the shared checkpoint folder
    and reading it back.

    Used where a plan must not be evaluated twice with different results (range
    bounds are sampled) or must not see its own later writes.  One job writes
    the rows; later readers see exactly those rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

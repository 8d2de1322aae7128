"""Session settings and the shared working folder.

All of the shop's times are UTC, so every job pins the session zone.  Jobs
that must cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``; a local session without that
setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shopflow") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC, as dates and hours of the shop are, and accept JSON objects that repeat a key."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session may fall back to a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="shopflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return the stored copy.

    Used where one intermediate result feeds several branches of a plan, so
    the work behind it runs once; the stored copy also cuts the lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the working root for one run of one job."""
    return f"{work_root(spark)}/shopflow/{name}-{uuid.uuid4().hex[:12]}"

"""Spark session helpers.

Every calendar field in this library is read in UTC, so plans pin the
session time zone. Lineage cuts go to the checkpoint folder the cluster
names in ``spark.checkpoint.dir``; a folder is only chosen here when none is
set (local runs and tests).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "brasa", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the library expects: UTC, AQE, Arrow, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Plans over cached tables repeat the cached plans; their printed text can outgrow the memory.
        .config("spark.sql.maxPlanStringLength", "1000000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates and hours are UTC everywhere."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, or a fresh local one when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    local = tempfile.mkdtemp(prefix="brasa-ckpt-")
    sc.setCheckpointDir(local)
    return local

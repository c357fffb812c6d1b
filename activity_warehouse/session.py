"""Session settings the warehouse relies on, and where it keeps its tables.

Naive application times are read as UTC instants and rendered with a ``+00``
suffix, so every job pins the session time zone to UTC.  Parquet timestamps are
written as INT64 microseconds so that the change-cursor filters can use the
file statistics (INT96 columns carry none).  Tasks take small shares of a table: ids
in sequence compress to a few bytes, so a share of the usual size can hold tens of millions
of rows, which fill a task's memory once they are grouped or sorted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Shares of files and of shuffles, where the session has Spark's own: setting, Spark's, ours.
SHARES = (("spark.sql.files.maxPartitionBytes", "134217728b", "16m"),
          ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "67108864b", "8m"),
          # Adaptive execution merges partitions below the advisory size, but never splits these.
          ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None, "1000"))
WAREHOUSE_ROOT_CONF = "spark.activity_warehouse.root"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job needs; safe to call repeatedly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    for setting, usual, share in SHARES:
        if spark.conf.get(setting, None) in (None, usual):
            spark.conf.set(setting, share)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only when neither is set (a local session, as in tests) is a fresh folder
    created and registered as the checkpoint directory.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    local = tempfile.mkdtemp(prefix="activity-warehouse-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession, job: str) -> str:
    """A fresh warehouse folder for one job run.

    ``spark.activity_warehouse.root`` names a base folder explicitly; otherwise
    the base is a subfolder of the shared checkpoint folder.
    """
    try:
        base = spark.conf.get(WAREHOUSE_ROOT_CONF)
    except Exception:
        base = None
    if not base:
        base = shared_dir(spark) + "/activity_warehouse"
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"

"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state (seen change ids, counters) grows with the feed; RocksDB
    # keeps it on local disk with incremental checkpoints instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    b = SparkSession.builder.master(master).appName("railspark")
    for k, v in _DEFAULTS.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode, where every task
    runs on this machine, a fresh temporary folder is used when it is unset.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="railspark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, so a job never overwrites what it reads."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Frames used by several later steps are computed once this way, and the
    lineage is cut, so a lost executor recomputes from the written files.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Keep a frame that several later steps read, in memory and on local disk.

    For intermediate frames of short, deterministic lineage: if an executor
    is lost, Spark recomputes the lost blocks from that lineage. Long or
    costly lineage is cut with :func:`materialize` instead. The frames kept
    this way are change batches and requests, small next to the tables; the
    block manager evicts them first when memory runs short.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)

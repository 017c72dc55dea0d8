"""Session settings and shared working folders.

Jobs that cut lineage or keep streaming progress need a folder every executor
can reach.  That folder is the one the cluster names in `spark.checkpoint.dir`;
it is read from the session and never replaced by a machine-local path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings a cluster deployment should carry; AQE re-plans joins and splits skewed partitions at runtime.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # scan splits and post-shuffle partitions of about 256 MB keep tasks few but within executor memory
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # streaming state (re-sent bill ids, open hours) lives in RocksDB off the JVM heap and is
    # checkpointed as changelogs, so large state neither exhausts executor memory nor rewrites snapshots
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app: str = "estate", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails when the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_generated(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return configured


def _looks_generated(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder under the configured one
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    return len(tail) == 36 and tail.count("-") == 4


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job `name`, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/estate-work/{name}/{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, fn: Callable, items: Iterable) -> list:
    """`[fn(x) for x in items]`, with the calls' Spark jobs submitted concurrently from a thread pool.

    Each call runs with the caller's Spark local properties (job group,
    scheduler pool, description) and job tags, so cancelling the caller's
    group or tag also cancels these jobs.
    """
    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(fn), items))

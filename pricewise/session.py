"""Session defaults and the shared working folder for checkpoints, models and outputs."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def spark_session(master: str | None = None, app_name: str = "pricewise",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings these jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at runtime, splits skewed join
    partitions (even where that adds a shuffle), and turns a shuffle join into a broadcast only when the materialized side is
    under the broadcast threshold.  Streaming state lives in RocksDB so that de-duplication
    and per-key state can outgrow executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Split a hot key's join partition even when an aggregation on the join key follows
        # (it then costs one extra shuffle of partial aggregates, not one task holding the key).
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved models and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  A local session without
    one gets a fresh temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="pricewise-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the working root, unique to this call."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{work_root(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def utc_run_id(now: datetime | None = None) -> str:
    """Run id of a scoring run: ``run-YYYYMMDDThhmmssZ`` in UTC, so that ids sort by time."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime("run-%Y%m%dT%H%M%SZ")

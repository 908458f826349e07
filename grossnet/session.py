"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins from measured sizes (so a
# lookup is broadcast only when it is actually small) and splits skewed join
# partitions, which matters because one key account holds a large share of the
# sales rows.  The planning-time broadcast limit stays at 10 MB because it is
# estimated from compressed file sizes; the runtime limit, set by measured
# shuffle output, is 64 MB.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


# Additional settings for a large cluster reading on the order of 100 TB.  The P&L
# shuffles the narrow sales rows and the post-invoice deductions on the sale key,
# tens of terabytes at that size: 200,000 initial shuffle partitions keep each
# under about 200 MB before AQE coalesces small ones to the 128 MB advisory size,
# so no reducer spills heavily.  Scan splits of 256 MB suit the column-pruned
# reads, and a partition counts as skewed above 512 MB and 4x the median.  The
# checkpoints of materialized aggregates are removed by Spark once unreferenced
# (they were written by the same application).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "200000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "grossnet",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None, profile: str = "default") -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    ``profile="cluster"`` adds the large-cluster sizing in ``CLUSTER_CONF``; an
    explicit ``shuffle_partitions`` or ``extra_conf`` entry still wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if profile == "cluster":
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    It is the one named by ``spark.checkpoint.dir``, which on a cluster must name
    storage every executor can reach; else the context's checkpoint folder, if one was
    set; else a folder in the session's warehouse, which executors share as well.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        context.getConf().get("spark.checkpoint.dir", None)
    if not configured and context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    path = (configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")
    context.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


__all__ = ["DEFAULT_CONF", "CLUSTER_CONF", "build_session", "shared_work_dir",
           "new_run_dir"]

"""Session helpers: the shared work folder and the cluster sizing profile."""

from __future__ import annotations

from grossnet.session import CLUSTER_CONF, DEFAULT_CONF, new_run_dir, shared_work_dir


def test_work_folder_follows_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    work = shared_work_dir(spark)
    assert configured is None or work == configured.rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(work) and second.startswith(work)


def test_cluster_profile_sizes_shuffles_and_keeps_defaults():
    assert int(CLUSTER_CONF["spark.sql.shuffle.partitions"]) >= 100_000
    assert CLUSTER_CONF["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == \
        CLUSTER_CONF["spark.sql.shuffle.partitions"]
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"

"""Test session helpers, including scratch directories and size limits read from the Spark config."""

from types import SimpleNamespace

import pytest

from lagcast.session import (
    get_broadcast_threshold,
    run_concurrently,
    new_output_path,
    materialize_and_release_shuffles,
    get_shared_dir,
)


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a fake cluster session that records the directories passed to ``setCheckpointDir``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context, given=checkpoint_dirs)


def test_output_paths_use_configured_shared_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_output_path(session, "model")
    second_path = new_output_path(session, "model")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/lagcast/model-"
    )
    assert session.given[0] == "hdfs:///shared/"


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


@pytest.mark.parametrize(
    "setting, size", [("10MB", 10 << 20), ("64k", 64 << 10), ("123b", 123), ("-1", -1)]
)
def test_broadcast_threshold_is_read_from_session_config(
    spark, session_setting, setting, size
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(spark) == size


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(1000).count, spark.range(3).count) == [
        1000,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_shuffle_cleanup_preserves_materialized_rows_and_restores_config(spark):
    counts = spark.range(100).selectExpr("id % 7 AS key").groupBy("key").count()
    assert sorted(materialize_and_release_shuffles(counts).collect()) == sorted(
        counts.collect()
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )

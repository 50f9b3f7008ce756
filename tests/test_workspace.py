"""Tests that intermediate results use shared storage, never node-local storage on a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from masterloom import workspace
from masterloom.concurrency import run_concurrently


def session_without_folder(master_url):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master_url
    return session


def test_intermediate_results_are_stored_in_configured_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_CONF_KEY)
    df = spark.range(10).selectExpr("named_struct('text', repeat('ü', 500)) AS nested")
    staged = workspace.stage(df)
    checkpointed = workspace.checkpoint(df)
    assert all(shared_folder in path for path in staged.rows.inputFiles())
    assert b"ReliableCheckpointRDD" in checkpointed.rows.rdd.toDebugString()
    assert staged.count == checkpointed.count == 10
    assert 10_000 < staged.size_in_bytes == checkpointed.size_in_bytes < 11_000


def test_cluster_requires_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session_without_folder("yarn"))


def test_local_mode_falls_back_to_temporary_folder():
    session = session_without_folder("local[2]")
    folder = workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    assert Path(folder).is_dir()


def test_concurrent_steps_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("tenant", "a")
    assert run_concurrently(
        spark, lambda: sc.getLocalProperty("tenant"), lambda: 2
    ) == ["a", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)

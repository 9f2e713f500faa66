"""Tests for checkpoint and working directory selection, and concurrent step execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from cartway.workspace import (
    CHECKPOINT_DIR_CONFIG,
    checkpoint,
    new_run_dir,
    run_concurrently,
    get_shared_dir,
    stage,
)


def make_mock_session(master, configured_dir=None, in_use=None):
    """Build a minimal mock session for directory selection, since a real session cannot change its master."""
    session, checkpoint_dirs = Mock(), [in_use]
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.setCheckpointDir = checkpoint_dirs.append
    session.sparkContext.getCheckpointDir = lambda: checkpoint_dirs[-1]
    return session


def test_checkpoints_and_working_files_use_configured_dir(spark):
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG)
    checkpointed = checkpoint(spark.range(3))
    assert (
        list(Path(configured_dir).glob("*/rdd-*/part-*")) and checkpointed.count() == 3
    )
    assert all(configured_dir in path for path in stage(spark.range(3)).inputFiles())
    first = new_run_dir(spark, "run")
    second = new_run_dir(spark, "run")
    assert configured_dir in first and first != second


def test_config_overrides_existing_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared", in_use="file:/scratch/1234")
    assert get_shared_dir(session) == "hdfs:///shared"


def test_cluster_requires_configured_shared_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONFIG):
        get_shared_dir(make_mock_session("yarn"))


def test_local_session_reuses_one_temp_dir():
    session = make_mock_session("local[2]")
    shared_dir = get_shared_dir(session)
    assert Path(shared_dir).is_dir() and get_shared_dir(session) == shared_dir


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)

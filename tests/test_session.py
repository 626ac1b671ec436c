"""Tests for the location and cleanup of checkpoint and staging directories."""

from contextlib import ExitStack
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest

from millrace.session import (
    IterationMaterialiser,
    scratch_folder,
    shared_folder,
    staged,
)


def mock_cluster_session(configured_dir: str | None):
    """Return a mock cluster session whose SparkContext has no checkpoint directory set yet."""
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch_folder(spark, "trial")
    second_dir = scratch_folder(spark, "trial")
    assert first_dir != second_dir
    assert Path(urlsplit(first_dir).path).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))
    session = mock_cluster_session("hdfs:///shared")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_only_auto_created_local_checkpoint_dir_is_removed_at_exit(tmp_path):
    unconfigured = mock_cluster_session(None)
    configured = mock_cluster_session(str(tmp_path))
    unconfigured.sparkContext.master = configured.sparkContext.master = "local[2]"
    with ExitStack() as exit_stack, mock.patch("atexit.register", exit_stack.callback):
        shared_folder(configured)
        shared_folder(unconfigured)
        created_dir = Path(*unconfigured.sparkContext.setCheckpointDir.call_args.args)
        assert created_dir.is_dir()
    assert not created_dir.exists()
    assert tmp_path.exists()


def test_staging_dir_is_removed_on_exception(spark):
    with pytest.raises(KeyError), staged(spark.range(3)) as staged_df:
        staging_dir = Path(urlsplit(staged_df.inputFiles()[0]).path).parent
        assert staged_df.count() == 3
        raise KeyError
    assert not staging_dir.exists()
    assert staging_dir.parent.exists()


def test_materialiser_keeps_only_latest_iteration(spark):
    materialiser = IterationMaterialiser(spark)
    first_df = materialiser.hand_over(spark.range(3))
    first_dir = Path(urlsplit(first_df.inputFiles()[0]).path).parent
    assert materialiser.hand_over(first_df.union(first_df)).count() == 6
    assert not first_dir.exists()

"""Tests that intermediate results are written to the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from watchfloor.storage.scratch import materialize, create_scratch_dir


def make_mock_dataframe(master: str, configured_dir: str | None) -> Mock:
    """Return a mock DataFrame whose SparkContext has no checkpoint directory set yet."""
    df = Mock()
    df.sparkSession.conf.get.return_value = configured_dir
    df.sparkSession.sparkContext.master = master
    df.sparkSession.sparkContext.getCheckpointDir.return_value = None
    return df


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark)
    second_dir = create_scratch_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())


def test_cluster_uses_configured_checkpoint_dir():
    df = make_mock_dataframe("yarn", "hdfs:///scratch")
    materialize(df)
    df.sparkSession.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///scratch"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(make_mock_dataframe(master, None))


def test_local_session_creates_checkpoint_dir():
    df = make_mock_dataframe("local[2]", None)
    materialize(df)
    [checkpoint_dir] = df.sparkSession.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()

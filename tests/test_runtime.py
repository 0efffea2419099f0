"""Test checkpoint directory resolution and the storage of intermediate results."""

from unittest.mock import Mock

import pytest

from twinsift.runtime import get_checkpoint_root, materialize, store


def session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session_without_checkpoints(master, None))


def test_uses_checkpoint_dir_from_session_config():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    get_checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_intermediate_results_use_reliable_checkpoint_storage(spark):
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )
    checkpoint_dir_name = get_checkpoint_root(spark).rpartition("/")[2]
    assert all(
        f"/{checkpoint_dir_name}/" in path
        for path in store(spark.range(3)).inputFiles()
    )

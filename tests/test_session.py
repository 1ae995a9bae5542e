from pathlib import Path
from unittest.mock import Mock

import pytest

from tallymill.session import (
    CHECKPOINT_SETTING,
    default_settings,
    materialize,
    scratch_path,
    get_checkpoint_dir,
)
from tests.support import settings


def fake_session(master, conf=None):
    session = Mock(conf=conf or {})
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = fake_session("yarn", {CHECKPOINT_SETTING: "hdfs://cluster/shared/"})
    first = scratch_path(session, "job")
    second = scratch_path(session, "job")
    assert first != second and first.startswith("hdfs://cluster/shared/job-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(fake_session(master))


def test_local_session_creates_checkpoint_dir():
    session = fake_session("local[4]")
    checkpoint_dir = get_checkpoint_dir(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_default_settings_respect_user_config_and_revert_on_exit(spark):
    with settings(spark, {"test.chosen": "mine"}):
        with default_settings(
            spark, {"test.chosen": "default", "test.open": "default"}
        ):
            assert spark.conf.get("test.chosen") == "mine"
            assert spark.conf.get("test.open") == "default"
        assert [spark.conf.get("test.chosen"), spark.conf.get("test.open", None)] == [
            "mine",
            None,
        ]

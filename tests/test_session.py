"""Where jobs write: the shared folder comes from the session."""

import pytest

from roadlog.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getConf(self):
        return _Conf({})

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """Stands in for a session on a cluster, without starting one."""

    def __init__(self, master, values=None):
        self.conf = _Conf(dict(values or {}))
        self.sparkContext = _Context(master)


def test_cluster_session_without_checkpoint_dir_fails():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn"))


def test_checkpoint_dir_is_used_and_registered():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/roadlog/"})
    assert shared_dir(session) == "hdfs://shared/roadlog"
    assert session.sparkContext.getCheckpointDir() == "hdfs://shared/roadlog/"

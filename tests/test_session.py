import pytest

from lendsight.session import checkpoint_root


class _Context:
    def __init__(self, conf, registered):
        self._conf, self.registered = conf, registered

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.registered

    def setCheckpointDir(self, path):
        self.registered = path


class _Session:
    def __init__(self, setting=None, registered=None):
        self.conf = {"spark.checkpoint.dir": setting} if setting else {}
        self.sparkContext = _Context(self.conf, registered)


def test_setting_wins_and_is_registered():
    s = _Session("hdfs://a/b")
    assert checkpoint_root(s) == "hdfs://a/b" == s.sparkContext.registered


def test_registered_folder_is_used_without_the_setting():
    assert checkpoint_root(_Session(registered="hdfs://a/c")) == "hdfs://a/c"


def test_raises_without_any_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session())

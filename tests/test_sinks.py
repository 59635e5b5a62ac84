"""Where stored tables go: the shared folder named by spark.checkpoint.dir."""

from __future__ import annotations

import pytest

from diffract.sources.sinks import fresh_folder, workspace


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

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = folder


class _Session:
    """Stands in for a SparkSession with the given master and settings."""

    def __init__(self, master, conf=None):
        self.conf = _Conf(dict(conf or {}))
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert workspace(s) == "hdfs:///shared/ckpt"
    first, second = fresh_folder(s, "rate"), fresh_folder(s, "rate")
    assert first.startswith("hdfs:///shared/ckpt/rate-") and first != second


def test_cluster_without_shared_folder_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace(_Session("yarn"))


def test_local_session_gets_a_scratch_folder():
    s = _Session("local[2]")
    folder = workspace(s)
    assert folder and s.conf.get("spark.checkpoint.dir") == folder

"""Where jobs put checkpoints and intermediate tables."""

from __future__ import annotations

import os

from tidemark.session import checkpoint_root, new_work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, conf=None, folder=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(folder)


def test_the_session_setting_wins():
    s = _Session({"spark.checkpoint.dir": "hdfs://shared/checkpoints"}, folder="file:/elsewhere")
    assert checkpoint_root(s) == "hdfs://shared/checkpoints"


def test_the_context_folder_is_used_next():
    assert checkpoint_root(_Session(folder="file:/cluster/checkpoints")) == "file:/cluster/checkpoints"


def test_a_private_folder_is_made_only_when_nothing_is_set():
    s = _Session()
    root = checkpoint_root(s)
    assert os.path.isdir(root) and s.sparkContext.getCheckpointDir() == root
    assert checkpoint_root(s) == root


def test_work_folders_are_new_each_time():
    s = _Session({"spark.checkpoint.dir": "/shared"})
    a, b = new_work_dir(s, "job"), new_work_dir(s, "job")
    assert a != b and a.startswith("/shared/job-") and b.startswith("/shared/job-")

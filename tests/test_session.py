"""The shared work folder: taken from the session, a temporary folder only in local mode."""

from __future__ import annotations

import pytest

from contrail import session


class _Conf:
    def __init__(self, value=None):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == session.CHECKPOINT_DIR_KEY and self.value else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = "file:" + folder + "/context-id"


class _Session:
    """A stand-in with just the parts the helper reads."""

    def __init__(self, master, configured=None):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master)


def test_configured_folder_wins():
    assert session.shared_dir(_Session("yarn", "hdfs:///shared/work/")) == "hdfs:///shared/work"


def test_local_session_gets_one_temporary_folder():
    s = _Session("local[4]")
    first = session.shared_dir(s)
    assert first.startswith("file:") and session.shared_dir(s) == first


def test_cluster_session_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session("spark://master:7077"))


def test_run_ids_sort_by_time_and_are_unique():
    ids = [session.new_run_id() for _ in range(50)]
    times = [i.split("-")[0] for i in ids]
    assert len(set(ids)) == 50 and times == sorted(times)

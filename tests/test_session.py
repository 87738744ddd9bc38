from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillbook.session import scratch_path, get_shared_folder


def make_fake_session(master, conf):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "rows")
    second = scratch_path(spark, "rows")
    assert first != second and spark.conf.get("spark.checkpoint.dir") in first


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {}))


def test_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_folder(make_fake_session("local[2]", {}))).is_dir()

"""Where jobs keep their working folders."""

from types import SimpleNamespace

import pytest

from keyloom import session


def _session(master, folder):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))


@pytest.mark.parametrize("folder", ["file:/shared/checkpoints", "hdfs://store/checkpoints", "/shared/checkpoints"])
def test_working_folders_keep_the_scheme_of_the_shared_folder(folder):
    assert session.run_dir(_session("yarn", folder), "job").startswith(f"{folder}/keyloom-runs/job-")


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_without_a_shared_folder_is_an_error(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.run_dir(_session(master, None), "job")

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyfold.runtime.scratch import Interim, checkpoint_to_files, new_scratch_path


@pytest.fixture
def shared(configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", tmp_path)
    return tmp_path


def test_checkpoint_writes_to_configured_directory(spark, shared):
    df = checkpoint_to_files(spark.range(3))
    assert df.count() == 3
    assert all(str(shared) in path for path in df.inputFiles())


def test_cleanup_removes_only_intermediate_results(spark, shared):
    (shared / "other").mkdir()
    with Interim(spark) as interim:
        df = interim.hold(interim.hold(spark.range(3)).filter("id > 0"))
        assert df.count() == 2
        assert len(list(shared.iterdir())) == 2
    assert list(shared.iterdir()) == [shared / "other"]


def test_cluster_without_checkpoint_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_checkpoint_cleans_up_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def find_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    existing_files = find_shuffle_files()
    deadline = time.monotonic() + 5
    checkpoint_to_files(spark.range(1000).repartition(3))
    while find_shuffle_files() - existing_files:
        assert time.monotonic() < deadline
        time.sleep(0.05)

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyhouse.sources.scratch import release_scratch, new_scratch_path, scratch_table


def _make_session(master, checkpoint_dir):
    spark = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = _make_session("yarn", "hdfs:///shared")
    assert new_scratch_path(spark).startswith("hdfs:///shared/")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(_make_session(master, None))


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert new_scratch_path(_make_session("local[4]", None)).startswith(str(tmp_path))


def test_cleanup_removes_only_files_written_by_current_process(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    Path(tmp_path, "tallyhouse-of-another-run").mkdir()
    scratch_table(spark.range(1))
    release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["tallyhouse-of-another-run"]

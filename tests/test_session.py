from pathlib import Path
from types import SimpleNamespace

import pytest

from brookmill.session import (
    materialize,
    scoped_settings,
    scratch_path,
    get_shared_dir,
    new_work_path,
)


def _session_without_shared_folder(master: str, checkpoint_dirs: list[str]):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_work_path(spark, "rows")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints


def test_only_local_session_falls_back_to_temp_dir():
    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_session_without_shared_folder("yarn", checkpoint_dirs))
    assert [
        get_shared_dir(_session_without_shared_folder("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs


def test_scratch_dir_is_removed_on_failure(spark):
    with pytest.raises(KeyError), scratch_path(spark, "rows") as scratch_dir:
        (Path(scratch_dir) / "file").write_text("content")
        raise KeyError
    assert not Path(scratch_dir).exists()


def test_scoped_settings_are_restored_on_exit(spark):
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.brookmill.example": "set"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.brookmill.example", None) is None

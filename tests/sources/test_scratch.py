import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from voltmart.sources.files import Location
from voltmart.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    get_shared_folder,
    temporary_folder,
)


def make_session_stub(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_cluster_checkpoint_dir():
    assert (
        get_shared_folder(
            make_session_stub("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_session_stub("yarn", {}))


def test_temporary_folder_is_deleted_on_error(spark):
    with pytest.raises(InterruptedError), temporary_folder(spark) as folder:
        assert (
            folder.startswith(get_shared_folder(spark))
            and Location(spark, folder).exists()
        )
        raise InterruptedError
    assert not Location(spark, folder).exists()
    assert Location(spark, get_shared_folder(spark)).exists()


def test_make_scratch_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path).make_scratch_folder()


def test_checkpoints_and_scratch_folders_are_deleted_on_exit(tmp_path):
    script = f"""
from voltmart.operators.materialize import materialize
from voltmart.session import build_session
from voltmart.sources.scratch import scratch_folder

spark = build_session(master="local[1]", settings={{"{CHECKPOINT_DIR_KEY}": "{tmp_path}"}})
kept = materialize(spark.range(3))
scratch_folder(spark)
spark.stop()
gateway = spark.sparkContext._gateway
gateway.shutdown()
gateway.proc.stdin.close()
gateway.proc.wait()
"""
    (tmp_path / "not ours").mkdir()
    subprocess.run(
        [sys.executable, "-c", script],
        check=True,
        cwd=Path(__file__).parents[2],
        timeout=300,
    )
    assert not [*tmp_path.glob("*/rdd-*"), *tmp_path.glob("voltmart-*")]
    assert (tmp_path / "not ours").exists()

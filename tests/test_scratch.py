"""Test that intermediate results are written to shared storage and cleaned up."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from curbside.sources.scratch import materialize, get_checkpoint_folder, staged


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def make_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in get_input_files(df)
    )


def test_staged_files_are_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), staged(spark, spark.range(5)) as df:
        files = get_input_files(df)
        raise KeyError
    assert files and not any(file.exists() for file in files)


def test_checkpoint_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert get_checkpoint_folder(
        make_session_without_checkpoint_dir("local[4]")
    ).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_session_without_checkpoint_dir("yarn"))

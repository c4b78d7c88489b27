"""Tests for work folders, materialized DataFrames and temporary session settings."""

from types import SimpleNamespace

import pytest

from barmill.errors import SettingsError
from barmill.session import session_settings
from barmill.storage import cached, materialize, qualify_path, create_work_folder


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    checkpoint_prefix = qualify_path(spark, checkpoint_dir) + "/"
    assert materialized_df.count() == 5
    assert all(
        qualify_path(spark, file).startswith(checkpoint_prefix)
        for file in materialized_df.inputFiles()
    )


def test_create_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        create_work_folder(SimpleNamespace(conf={}, sparkContext=context), "any")


def test_context_managers_unpersist_and_restore_settings_on_error(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), session_settings(spark, {key: "3", "made.up": "1"}):
        with cached(spark.range(3)) as df:
            raise KeyError
    assert (spark.conf.get(key), spark.conf.get("made.up", None)) == (
        original_value,
        None,
    )
    assert not df.is_cached

"""Tests for the scratch workspace, which requires shared storage when running on a cluster."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from decoylens import workspace
from decoylens.errors import ConfigurationError
from decoylens.workspace import materialize, release


def make_fake_session(master, shared_folder=None):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=spark_context,
        conf={workspace.SHARED_FOLDER_SETTING: shared_folder},
    )


def test_get_shared_folder_returns_configured_path():
    assert (
        workspace.get_shared_folder(make_fake_session("yarn", "hdfs:///scratch"))
        == "hdfs:///scratch"
    )


def test_get_shared_folder_falls_back_to_local_path_only_in_local_mode():
    assert workspace.get_shared_folder(make_fake_session("local[2]"))
    with pytest.raises(ConfigurationError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(make_fake_session("yarn"))


def test_materialize_reads_rows_back_from_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        workspace.get_shared_folder(spark) in uri
        for uri in materialized_df.inputFiles()
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, [spark.range(3).count, spark.range(1).count]
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/kept")
    external_df = spark.read.parquet(f"{tmp_path}/kept")
    scratch_df = materialize(spark.range(3))
    scratch_paths = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
    release(external_df, scratch_df, scratch_df)
    assert (
        external_df.count() == 3
        and scratch_paths
        and not any(path.exists() for path in scratch_paths)
    )

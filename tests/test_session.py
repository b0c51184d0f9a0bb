"""Tests for shared scratch space, temporary Spark settings and concurrent actions."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from claimloom.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    new_scratch_path,
    temporary_settings,
    workspace,
)
from tests.samples import setting


def make_stub_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Create a stub of a SparkSession running on a YARN cluster."""
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda _path: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_scratch_path_uses_configured_directory_without_local_fallback():
    configured_session = make_stub_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "lake").startswith(
        "hdfs:///shared/lake_"
    )
    assert new_scratch_path(configured_session, "lake") != new_scratch_path(
        configured_session, "lake"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_stub_cluster_session({}), "lake")


def test_workspace_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    with workspace(spark) as materialize_outer:
        outer_file = get_first_input_file(materialize_outer(spark.range(3)))
        with workspace(spark) as materialize_inner:
            inner_file = get_first_input_file(materialize_inner(spark.range(3)))
        assert outer_file.exists() and not inner_file.exists()


def test_temporary_settings_restore_original_values(spark):
    with setting(spark, "test.chosen", "own"):
        with temporary_settings(spark, {"test.chosen": "other", "test.open": "other"}):
            assert (
                spark.conf.get("test.chosen") == spark.conf.get("test.open") == "other"
            )
        assert (spark.conf.get("test.chosen"), spark.conf.get("test.open", None)) == (
            "own",
            None,
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed

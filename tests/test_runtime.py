"""Tests for scratch storage, configurable limits and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from maitre.runtime.concurrency import run_concurrently
from maitre.runtime.limits import MAX_TASK_ROWS
from maitre.runtime.scratch import materialize, scratch_scope, get_checkpoint_dir
from maitre.runtime.session import build_compressed_write_session


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_first_input_file(materialize(spark.range(3))).is_relative_to(
        checkpoint_dir
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_path = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        actions = dict.fromkeys(
            "ab", lambda: get_first_input_file(materialize(spark.range(3)))
        )
        scoped_paths = run_concurrently(spark, actions).values()
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists()
    assert not any(path.exists() for path in scoped_paths)


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_concurrent_actions_inherit_job_group_and_propagate_exceptions(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        actions = dict.fromkeys("ab", lambda: sc.getLocalProperty("spark.jobGroup.id"))
        assert run_concurrently(spark, actions) == {"a": "nightly", "b": "nightly"}
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, {**actions, "c": lambda: 1 / 0})
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_limit_must_be_positive(spark, configure):
    configure({MAX_TASK_ROWS.setting: 0})
    with pytest.raises(ValueError, match=MAX_TASK_ROWS.setting):
        MAX_TASK_ROWS.of(spark)


def test_compressed_write_session_respects_configured_codec(spark, configure):
    codec_key = "spark.sql.parquet.compression.codec"
    assert (
        build_compressed_write_session(spark).conf.get(codec_key),
        spark.conf.get(codec_key),
    ) == ("zstd", "snappy")
    configure({codec_key: "gzip"})
    assert build_compressed_write_session(spark).conf.get(codec_key) == "gzip"

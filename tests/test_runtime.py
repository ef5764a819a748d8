"""Tests for shared directory resolution and background actions."""

from unittest.mock import Mock

import pytest

from offerloom import runtime


def _mock_session(master: str, configured_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_dirs_are_unique_and_under_configured_shared_dir():
    session = _mock_session("yarn", "hdfs:///scratch/")
    first_dir, second_dir = (runtime.new_scratch_dir(session, "run") for _ in range(2))
    assert first_dir.startswith("hdfs:///scratch/run-") and first_dir != second_dir


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(_mock_session("yarn", None))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(runtime.tempfile, "tempdir", str(tmp_path))
    assert runtime.get_shared_dir(_mock_session("local[2]", None)).startswith(
        str(tmp_path)
    )


def test_background_error_is_raised_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError), runtime.background(
        spark, at_once=1
    ) as submit:
        submit(lambda: 1 / 0)
        submit(completed.append, "report")
    assert completed == ["report"]


def test_background_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert runtime.run_concurrently(
            spark, [lambda: sc.getLocalProperty("spark.jobGroup.id")]
        ) == ["nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

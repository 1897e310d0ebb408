"""Tests for intermediate data locations and Spark session helpers."""

from types import SimpleNamespace

import pytest

from orderloom import session


def test_materialize_writes_to_shared_folder(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    folder = session.shared_folder(spark).removeprefix("file:")
    assert files and all(folder in file for file in files)


def test_cluster_never_falls_back_to_local_folder():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_cluster_session(
        {session.SHARED_FOLDER_SETTING: "hdfs://shop/steps/"}
    )
    assert session.scratch_folder(configured_session, "step").startswith(
        "hdfs://shop/steps/step-"
    )
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_SETTING):
        session.shared_folder(make_cluster_session({}))


def test_overridden_settings_are_restored_after_an_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "orderloom.unset": "set"}
    with pytest.raises(KeyError), session.overridden(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_concurrent_actions_complete_when_one_fails(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]

"""Tests that jobs restore the caller's session state and wait for all concurrent actions to finish."""

import time

import pytest

from showloom.session import cached, run_concurrently, session_defaults


def test_session_defaults_preserve_explicit_config_and_are_unset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    explicit_key = "spark.sql.shuffle.partitions"
    with pytest.raises(KeyError), session_defaults(
        spark, {unset_key: "5", explicit_key: "99"}
    ):
        assert (spark.conf.get(unset_key), spark.conf.get(explicit_key)) == ("5", "8")
        raise KeyError
    assert (spark.conf.get(unset_key, None), spark.conf.get(explicit_key)) == (
        None,
        "8",
    )


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def action(name):
        if name == "fails":
            raise KeyError(name)
        time.sleep(0.2)
        finished.append(name)

    with pytest.raises(KeyError):
        run_concurrently(spark, action, ["fails", "slow"])
    assert finished == ["slow"]

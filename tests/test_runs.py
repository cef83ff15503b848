"""Tests for the lock and run journal used by every refresh."""

import time

import pytest
from tallyhouse.session import run_concurrently


def make_flaky_stage(*failures: Exception):
    """Return a stage that raises the given exceptions, one per attempt, and then succeeds."""
    pending = list(failures)

    def stage(_):
        if pending:
            raise pending.pop(0)

    return stage


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []

    def job(seconds: float) -> None:
        time.sleep(seconds)
        completed.append(1 / seconds)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 0.5])
    assert completed == [2]

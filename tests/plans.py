"""Record the physical plan of every DataFrame that a session writes or collects."""

from collections.abc import Callable
from functools import wraps
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

_RECORDER_CONFIG_KEY = "tests.planRecorder"


class PlanRecorder:
    """Patches DataFrame actions globally, recording plans only for watched sessions and their streaming queries."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._plans: dict[str, list[str]] = {}
        for action in ("collect", "count", "isEmpty", "persist"):
            monkeypatch.setattr(
                DataFrame,
                action,
                self._recording(getattr(DataFrame, action), lambda df: df),
            )
        for action in ("parquet", "csv", "jdbc"):
            monkeypatch.setattr(
                DataFrameWriter,
                action,
                self._recording(getattr(DataFrameWriter, action), lambda w: w._df),
            )

    def watch(self, session: SparkSession) -> list[str]:
        """Start recording a session's plans and return the list they are appended to."""
        session.conf.set(_RECORDER_CONFIG_KEY, key := uuid4().hex)
        return self._plans.setdefault(key, [])

    def _recording(self, action: Callable, get_df: Callable) -> Callable:
        @wraps(action)
        def record_and_run(instance, *args, **kwargs):
            df = get_df(instance)
            if key := df.sparkSession.conf.get(_RECORDER_CONFIG_KEY, None):
                self._plans[key].append(
                    df._jdf.queryExecution().executedPlan().toString()
                )
            return action(instance, *args, **kwargs)

        return record_and_run

"""Shared fixtures for Spark sessions, test data directories and query results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import joins, repeats
from tallyhouse.registry import QUERIES
from tallyhouse.session import build_session
from tests import odd_data
from tests.plans import PlanRecorder
from tests.support import QueryResult, collect_rows

_MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "ERROR",
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "6g",
        # The suite runs many short jobs, which finish faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn800m -XX:MetaspaceSize=400m"
        ),
    }
    # Retry failed tasks, as a cluster would.
    return build_session("tests", "local[*,2]", spark_conf)


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that runs large-scale query plans on small data, in a time zone with daylight saving.

    Automatic broadcast joins and partition coalescing are disabled, so results must be correct across partitions.
    """
    return _apply_stress_config(spark.newSession())


def _apply_stress_config(session: SparkSession) -> SparkSession:
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture
def screened(spark, monkeypatch) -> SparkSession:
    """Return a stress-test session with AQE disabled and fingerprint prefiltering forced for all input sizes."""
    monkeypatch.setattr(repeats, "SCREEN_ABOVE_ROWS", 0)
    monkeypatch.setattr(joins, "SMALL_BATCH_ROWS", 0)
    session = _apply_stress_config(spark.newSession())
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a data directory containing small edge-case tables."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_data.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def recorder() -> Iterator[PlanRecorder]:
    with pytest.MonkeyPatch.context() as patch:
        yield PlanRecorder(patch)


@pytest.fixture(scope="session", autouse=True)
def start_query(
    request, spark, recorder, odd_dir
) -> Iterator[Callable[[str, str], Future]]:
    """Yield a function that submits a query once per dataset. Selected tests' queries are prefetched in the background."""

    def run_query(name: str, dataset: str) -> QueryResult:
        is_edge_case = dataset == "odd"
        data_dir = (
            odd_dir if is_edge_case else f"{os.environ['TEST_DATA_DIR']}/{dataset}"
        )
        session = (
            _apply_stress_config(spark.newSession())
            if is_edge_case
            else spark.newSession()
        )
        plans = recorder.watch(session)
        df = QUERIES[name](session, data_dir)
        return QueryResult(
            name, data_dir, df.dtypes, collect_rows(df), "\n".join(plans)
        )

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    submit_query = cache(lambda name, dataset: pool.submit(run_query, name, dataset))
    for item in request.session.items:
        if "result" in item.fixturenames:
            submit_query(*item.callspec.params["result"])
    yield submit_query
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, start_query) -> QueryResult:
    """Return the result of the query specified with `tests.support.parametrize_queries`."""
    return start_query(*request.param).result()


def pytest_collection_modifyitems(items) -> None:
    """Run tests that depend on background queries last."""
    items.sort(key=lambda item: "result" in item.fixturenames)

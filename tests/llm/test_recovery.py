"""Test that results are unchanged when tasks fail after producing their output and are retried."""

from collections.abc import Callable

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.session import run_concurrently
from tests.llm.support import sample_dir
from tests.support import assert_rows_equal, collect_rows

JOBS = [
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.passage_dedup,
    queries.embedding_neighbours,
]


def fail_first_attempt(function: Callable, marker_dir: str) -> Callable:
    """Wrap `function` so each task's first attempt yields all output, writes a marker to `marker_dir` and fails."""

    def wrapper(batches):
        yield from function(batches)
        if (task := TaskContext.get()).attemptNumber() == 0:
            open(f"{marker_dir}/{task.taskAttemptId()}", "w").close()
            raise OSError("made to fail")

    return wrapper


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[tuple[Callable, bool], list[tuple]]:
    """Return each job's rows with and without injected task failures."""
    marker_dir = tmp_path_factory.mktemp("deaths")
    map_in_arrow = DataFrame.mapInArrow
    sessions = {
        inject_failures: spark.newSession() for inject_failures in (False, True)
    }

    def flaky_map_in_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
        should_fail = df.sparkSession is sessions[True]
        return map_in_arrow(
            df,
            fail_first_attempt(function, str(marker_dir)) if should_fail else function,
            schema,
        )

    def run_case(case: tuple[Callable, bool]) -> list[tuple]:
        job, inject_failures = case
        return collect_rows(job(sessions[inject_failures], sample_dir()))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
        rows = run_concurrently(
            spark,
            run_case,
            [(job, inject_failures) for job in JOBS for inject_failures in sessions],
        )
    assert len(list(marker_dir.iterdir())) > 4 * len(JOBS)
    return rows


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_change_results(results, job):
    assert results[job, False]
    assert_rows_equal(results[job, True], results[job, False])

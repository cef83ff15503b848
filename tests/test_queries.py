"""Compare each query's result with its reference SQL, where one exists."""

from importlib import import_module
from importlib.util import find_spec

from tallyhouse.registry import QUERIES
from tallyhouse.sources.scratch import materialize
from tests.support import QueryResult, assert_rows_equal, parametrize_queries, run_sql


def get_reference_sql(query_name: str) -> str | None:
    """Return the constant named after the query from its sibling `sql` module, or None if there is none."""
    module_name = QUERIES[query_name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def assert_matches_reference_sql(
    result: QueryResult, statement: str | None = None
) -> None:
    columns, rows = run_sql(
        statement or get_reference_sql(result.name), result.data_dir
    )
    assert rows, "the data gives this query nothing to do"
    assert result.columns == columns
    assert_rows_equal(result.rows, rows)


@parametrize_queries(*[name for name in QUERIES if get_reference_sql(name)], on=["odd"])
def test_query_matches_reference_sql_on_edge_cases(result):
    assert_matches_reference_sql(result)


def find_unscalable_operators(plan_text: str) -> list[str]:
    return [
        name
        for name in ("EvalPython", "InPandas", "CartesianProduct", "NestedLoopJoin")
        if name in plan_text
    ]


@parametrize_queries(*QUERIES, on=["odd"])
def test_plan_has_no_python_udfs_or_nested_loop_joins(result):
    assert result.plan and not find_unscalable_operators(result.plan)


def test_cross_join_in_materialized_step_is_detected(spark, recorder):
    session = spark.newSession()
    plans = recorder.watch(session)
    materialize(session.range(2).crossJoin(session.range(2).toDF("other"))).collect()
    assert find_unscalable_operators(plans[0]) and not find_unscalable_operators(
        plans[-1]
    )

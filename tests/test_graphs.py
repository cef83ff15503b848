"""Test connected components and PageRank against directly computed solutions."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tallyhouse.analytics.sql import BASKET_PAIRS
from tallyhouse.operators import graphs
from tallyhouse.operators.graphs import connected_components, pagerank
from tests.support import (
    assert_rows_equal,
    make_df,
    parametrize_queries,
    collect_rows,
    run_sql,
)


def assert_solves_pagerank(rows: list[tuple], edges: list[tuple]) -> None:
    degrees = Counter(node for edge in edges for node in edge[:2])
    index = {node: i for i, node in enumerate(degrees)}
    weights = np.zeros((len(index), len(index)))
    for a, b, weight in edges:
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    system = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(index), 0.15 / len(index)))
    assert sorted(row[:2] for row in rows) == sorted(degrees.items())
    assert [score for *_, score in rows] == pytest.approx(
        [scores[index[row[0]]] for row in rows], rel=1e-7
    )
    assert sum(score for *_, score in rows) == pytest.approx(1, abs=1e-9)


def test_connected_components_of_path_star_and_cycle(spark):
    path = Random(7).sample(range(200), 200)
    star = list(range(399, 299, -1))
    cycle = [502, 500, 503, 501]
    edges = [
        *pairwise(path),
        *[(star[0], node) for node in star],
        *pairwise([*cycle, *cycle]),
    ]
    actual_df = connected_components(make_df(spark, edges, "a int, b int"))
    assert_rows_equal(
        actual_df,
        [
            (node, min(component))
            for component in (path, star, cycle)
            for node in component
        ],
    )


def test_pagerank_with_sharded_hub_and_disconnected_components(spark):
    edges = [
        *[(0, leaf, leaf) for leaf in range(1, 40)],
        (50, 51, 3),
        (60, 61, 1),
        (61, 62, 9),
        (60, 62, 2),
    ]
    actual_df = pagerank(
        make_df(spark, edges, "a int, b int, weight int"), links_per_shard=8
    )
    assert_solves_pagerank(collect_rows(actual_df), edges)


def test_empty_graph_returns_no_rows(spark):
    edges_df = make_df(spark, [], "a int, b int, weight int")
    assert pagerank(edges_df).isEmpty()
    assert connected_components(edges_df).isEmpty()


@parametrize_queries("product_copurchase_rank")
def test_copurchase_rank_matches_exact_pagerank(result):
    _, pairs = run_sql(
        f"SELECT code_a, code_b, baskets FROM ({BASKET_PAIRS})", result.data_dir
    )
    assert_solves_pagerank(result.rows, pairs)


def test_pagerank_iteration_joins_one_row_per_node_not_per_edge(spark, monkeypatch):
    edges = [(a, b, a + b) for a in range(12) for b in range(a)]
    row_counts = []
    original_step = graphs._rank_step

    def spy_rank_step(scores, links, *args):
        if not row_counts:
            row_counts.append(links.count())
        return original_step(scores, links, *args)

    monkeypatch.setattr(graphs, "_rank_step", spy_rank_step)
    assert_solves_pagerank(
        collect_rows(pagerank(make_df(spark, edges, "a int, b int, weight int"))), edges
    )
    assert row_counts == [12]

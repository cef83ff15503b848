"""Test forest traversal against a heap-based reference, and nearest neighbour results against brute force."""

import heapq

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import build_index, find_nearest_neighbours
from tallyhouse.llm.projection_trees import Forest, to_unit_vectors, build_tree
from tests.llm.support import documents, sample_dir, read_sample_rows
from tests.support import assert_rows_equal, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def assert_min_recall(
    actual: list[tuple], vectors: dict[int, list[float]], k: int
) -> None:
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], k
    )
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(np.dot(vectors[query_id], vectors[vec_id]), 1e-12)
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_leaf_order_matches_best_first_search_across_trees():
    vectors = np.random.default_rng(1).normal(size=(600, 6))
    forest = Forest(
        np.stack(
            [build_tree(to_unit_vectors(vectors, 9.0), 4, seed) for seed in range(3)]
        ),
        9.0,
    )
    for direction, actual_leaves in zip(
        to_unit_vectors(vectors[:5], None),
        forest.best_leaves(vectors[:5], 48),
        strict=True,
    ):
        heap, priorities = [(-np.inf, tree, 1) for tree in range(3)], {}
        while heap:
            distance, tree, node = heapq.heappop(heap)
            if node >= 16:
                priorities[16 * tree + node - 16] = max(distance, 0)
                continue
            margin = (
                direction @ forest.planes[tree, node, :-1]
                - forest.planes[tree, node, -1]
            )
            heapq.heappush(heap, (max(distance, margin), tree, 2 * node))
            heapq.heappush(heap, (max(distance, -margin), tree, 2 * node + 1))
        assert [priorities[leaf] for leaf in actual_leaves] == pytest.approx(
            list(priorities.values()), abs=1e-6
        )
        assert sorted(actual_leaves) == list(range(48))
        [top_leaves] = forest.best_leaves(direction[None, :-1], 9)
        assert [priorities[leaf] for leaf in top_leaves] == pytest.approx(
            list(priorities.values())[:9], abs=1e-6
        )


def test_handles_ties_invalid_vectors_and_skewed_leaf_with_small_blocks(strained):
    vectors = dict(
        enumerate((np.random.default_rng(2).integers(1, 9, (90, 4)) - 4.5).tolist())
    )
    vectors |= dict.fromkeys(range(100, 160), [3.5, 3.5, 3.5, 0.1])
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [float("nan")] * 4,
        [float("-inf"), 1.0, 1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        (5, vectors[5]),
        (99, [9.0]),
        (None, [9.0] * 4),
        *enumerate(invalid_vectors, 200),
    ]
    vectors[99] = [9.0, 0.0, 0.0, 0.0]
    df = documents(strained, rows, VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(
        build_index(df, trees=2, leaf_rows=32),
        df,
        7,
        leaves=99,
        components_per_block=96,
    )
    assert_rows_equal(result_df, brute_force_neighbours(vectors, list(vectors), 7))


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = {vec_id: [float(vec_id - 5), 1.0] for vec_id in range(12)}
    df = documents(spark, vectors.items(), VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(
        build_index(df, trees=1, leaf_rows=2), df.filter("vec_id = 3"), 20, leaves=1
    )
    assert_rows_equal(result_df, brute_force_neighbours(vectors, [3], 20))


def test_empty_input_returns_no_rows(spark):
    df = documents(spark, [], VECTOR_SCHEMA)
    assert find_nearest_neighbours(build_index(df), df, 3).isEmpty()


def test_recall_on_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)] + 0.4 * rng.normal(
        size=(4000, 24)
    )
    vectors = dict(enumerate((points * rng.lognormal(0, 0.4, (4000, 1))).tolist()))
    df = documents(spark, vectors.items(), VECTOR_SCHEMA)
    assert_min_recall(
        collect_rows(
            find_nearest_neighbours(build_index(df), df.filter("vec_id % 20 = 0"), 10)
        ),
        vectors,
        10,
    )


def test_recall_on_sample_embeddings(spark):
    result_df = queries.embedding_neighbours(spark, sample_dir())
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_min_recall(
        collect_rows(result_df),
        dict(read_sample_rows("embeddings", "vec_id", "embedding")),
        20,
    )

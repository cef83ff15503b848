"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

Only the trees' hyperplanes, whose size is bounded, are sent to every task. Each vector is assigned to one leaf per
tree, and each query selects leaves with a priority queue. Vectors and queries are cogrouped by cell (a range of
adjacent leaves), where candidates are ranked exactly. The number of leaves to search is calibrated against brute force.
"""

from dataclasses import dataclass, replace
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    flatten_lists,
    concat_ranges,
    find_runs,
    to_lists,
    to_matrix,
)
from tallyhouse.llm.projection_trees import Forest, to_unit_vectors, build_tree
from tallyhouse.llm.sampling import deterministic_uniform
from tallyhouse.llm.tasks import Batches, map_batches, map_groups
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import top_k_per_group
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

MAX_FOREST_BYTES = 1 << 26
COMPONENTS_PER_BLOCK = 1 << 19
_SAMPLE_ROWS_PER_LEAF = 16
_SCORES_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-12
_CANDIDATES_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """A forest and its indexed `rows` (vec_id, vector, leaves), with row count `size` and vector dimension `width`."""

    forest: Forest
    rows: DataFrame
    size: int
    width: int


def build_index(
    vectors: DataFrame, trees: int = 8, leaf_rows: int = 64
) -> NeighbourIndex:
    """Build a nearest neighbour index from a DataFrame of vec_id and embedding.

    Rows with a null id are skipped, as are vectors that are null, zero or contain a null or non-finite component.
    Shorter vectors are zero-padded. Each tree is fitted in its own task on a sample of 16 rows per leaf. Tree depth
    targets `leaf_rows` rows per leaf but is capped by `MAX_FOREST_BYTES`; past that cap, leaves hold more rows.
    """
    valid = _filter_valid_vectors(vectors)
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    size, width, radius = valid.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    width, radius = width or 1, radius or 1.0
    valid = valid.withColumn("vector", _resize_vector(width))
    depth = min(
        ceil(log2(max(size / leaf_rows, 1))),
        int(log2(MAX_FOREST_BYTES / (4 * trees * (width + 2)))),
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree = sample["tree"][0].as_py()
        unit_vectors = to_unit_vectors(
            _to_float64_matrix(sample.sort_by("vec_id")), radius
        )
        return pa.table(
            {
                "tree": [tree],
                "planes": [build_tree(unit_vectors, depth, tree).tobytes()],
            }
        )

    samples = valid.selectExpr("*", f"explode(sequence(0L, {trees - 1})) AS tree")
    samples = samples.where(
        deterministic_uniform("vec_id", "tree") * size < _SAMPLE_ROWS_PER_LEAF << depth
    ).distinct()
    planes = np.zeros((trees, 1 << depth, width + 2), np.float32)
    for row in map_groups(
        samples, ["tree"], fit_tree, "tree long, planes binary"
    ).collect():
        planes[row.tree] = np.frombuffer(row.planes, np.float32).reshape(
            planes.shape[1:]
        )
    forest = Forest(planes, radius)

    def assign_leaves(batches: Batches) -> Batches:
        return (
            batch.append_column(
                "leaves", to_lists(forest.leaves_of(_to_float64_matrix(batch)))
            )
            for batch in batches
        )

    return NeighbourIndex(
        forest,
        materialize(map_batches(valid, assign_leaves, _schema_with_leaves(valid))),
        size,
        width,
    )


def find_nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    leaves: int | None = None,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as query_id, rank (1-based), vec_id and score.

    The score is the inner product in double precision. Queries have vec_id and embedding columns and are filtered as
    in `build_index`. A query never matches its own id. Ties go to the smaller vec_id, and a duplicate id counts once,
    with its best score. Each query searches `leaves` leaves, which defaults to `estimate_leaves_for_recall`. Queries
    with fewer than `k` results are retried with more leaves.
    """
    pending = (
        _filter_valid_vectors(queries)
        .withColumn("vector", _resize_vector(index.width))
        .distinct()
    )
    total_leaves = index.forest.trees * index.forest.leaves_per_tree
    # Identical vectors tie for every query, so only the k + 1 smallest ids per vector can appear in the results.
    rows = materialize(
        top_k_per_group(index.rows.distinct(), ["vector"], ["vec_id"], k + 1).drop(
            "position"
        )
    )
    index = replace(index, rows=rows)
    leaves = min(leaves or estimate_leaves_for_recall(index, queries, k), total_leaves)
    results = queries.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0)
    while True:
        matches = materialize(
            _search(
                index, pending, k, leaves, max(components_per_block // index.width, 1)
            )
        )
        completed = matches.where(F.col("rank") == k).select("query_id")
        pending = materialize(
            pending.join(completed.toDF("vec_id"), "vec_id", "left_anti")
        )
        if leaves == total_leaves or pending.isEmpty():
            return results.union(matches)
        results = results.union(matches.join(completed, "query_id", "left_semi"))
        leaves = min(8 * leaves, total_leaves)


def estimate_leaves_for_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_size: int = 200,
) -> int:
    """Estimate how many leaves to search to reach the target `recall`, using up to `sample_size` queries.

    The ground truth is computed by brute force in a single pass over the index.
    """
    sample = (
        _filter_valid_vectors(queries)
        .withColumn("vector", _resize_vector(index.width))
        .dropDuplicates(["vec_id"])
    )
    sample = (
        sample.orderBy(deterministic_uniform("vec_id"))
        .limit(sample_size)
        .toArrow()
        .sort_by("vec_id")
    )
    if not len(sample):
        return 1

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            all_pairs = [(np.arange(len(sample)), np.arange(len(batch)))]
            yield from _find_top_k_pairs(sample, batch, all_pairs, k).to_batches()

    ground_truth = _merge_candidates(
        map_batches(index.rows.drop("leaves"), search_brute_force, _CANDIDATES_SCHEMA),
        k,
        groups=len(sample),
    )
    ground_truth = (
        index.rows.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "vec_id", "leaves")
        .distinct()
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    query_idx = np.searchsorted(sample["vec_id"], ground_truth["query_id"])
    true_leaves = to_matrix(ground_truth["leaves"])
    total_leaves = index.forest.trees * index.forest.leaves_per_tree
    num_leaves = 16
    while True:
        num_leaves = min(4 * num_leaves, total_leaves)
        first_hit_ranks = np.empty(len(ground_truth))
        for i, visited in enumerate(
            index.forest.best_leaves(_to_float64_matrix(sample), num_leaves)
        ):
            leaf_ranks = np.full(total_leaves, np.inf)
            leaf_ranks[visited] = np.arange(1, num_leaves + 1)
            first_hit_ranks[query_idx == i] = leaf_ranks[
                true_leaves[query_idx == i]
            ].min(axis=1)
        if (
            required_leaves := np.sort(first_hit_ranks)[
                ceil(recall * len(ground_truth)) - 1
            ]
        ) <= num_leaves:
            return int(required_leaves)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    dtype = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(dtype).alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _resize_vector(width: int) -> Column:
    """Zero-pad or truncate the vector to `width`. Components past the index width would only be multiplied by zero."""
    return F.expr(
        f"slice(concat(vector, array_repeat(vector[0] - vector[0], {width} - size(vector))), 1, {width})"
    )


def _schema_with_leaves(vectors: DataFrame) -> str:
    return f"vec_id long, vector {dict(vectors.dtypes)['vector']}, leaves array<int>"


def _to_float64_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(rows["vector"]).astype(np.float64)


def _search(
    index: NeighbourIndex, queries: DataFrame, k: int, leaves: int, block_size: int
) -> DataFrame:
    """Rank the rows in each query's selected leaves. Cells over `block_size` rows or queries are split into tiles."""
    forest = index.forest
    leaves_per_cell = max(
        forest.leaves_per_tree >> (index.size // block_size).bit_length(), 1
    )

    def route_queries(batches: Batches) -> Batches:
        chunk_size = max(_SCORES_PER_BATCH // leaves, 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            leaf_ids = np.sort(
                forest.best_leaves(_to_float64_matrix(chunk), leaves)
            ).ravel()
            starts, counts = find_runs(
                np.arange(len(leaf_ids)) // leaves << 32 | leaf_ids // leaves_per_cell
            )
            query_offsets = np.searchsorted(
                starts, leaves * np.arange(len(chunk) + 1)
            ).astype(np.int32)
            yield chunk.append_column(
                "by_cell",
                pa.ListArray.from_arrays(query_offsets, to_lists(leaf_ids, counts)),
            )

    def rank_tile(query_table: pa.Table, stored: pa.Table) -> pa.Table:
        (leaf_ids, counts), stored_leaves = (
            flatten_lists(query_table["leaves"]),
            stored["leaf"].to_numpy(),
        )
        order = np.argsort(leaf_ids, kind="stable")
        query_idx, leaf_ids = (
            np.repeat(np.arange(len(query_table)), counts)[order],
            leaf_ids[order],
        )
        leaf_runs = zip(*find_runs(leaf_ids), strict=True)
        buckets = [
            (
                query_idx[start : start + count],
                np.flatnonzero(stored_leaves == leaf_ids[start]),
            )
            for start, count in leaf_runs
        ]
        return _find_top_k_pairs(query_table, stored, buckets, k)

    routed = materialize(
        map_batches(
            queries,
            route_queries,
            f"{queries.schema.toDDL()}, by_cell array<array<int>>",
        )
    )
    cell_queries = routed.select(
        "vec_id", "vector", F.explode("by_cell").alias("leaves")
    )
    cell_queries = cell_queries.withColumn(
        "cell", F.expr(f"leaves[0] DIV {leaves_per_cell}")
    )
    cell_rows = index.rows.select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    cell_rows = cell_rows.withColumn("cell", F.expr(f"leaf DIV {leaves_per_cell}"))
    num_blocks = F.ceil(F.count("*") / block_size)
    query_stats = cell_queries.groupBy("cell").agg(
        F.count("*").alias("visits"), num_blocks.alias("query_blocks")
    )
    row_stats = cell_rows.groupBy("cell").agg(num_blocks.alias("row_blocks"))
    cells, metrics = materialize_with_metrics(
        query_stats.join(row_stats, "cell"), lists=F.expr("sum(visits * row_blocks)")
    )
    cells = broadcast_if_small(cells.drop("visits"))
    tiles = _group_by_tile(cell_queries, cells, "query", "row").cogroup(
        _group_by_tile(cell_rows, cells, "row", "query")
    )
    return _merge_candidates(
        tiles.applyInArrow(rank_tile, _CANDIDATES_SCHEMA),
        k,
        ceil((metrics["lists"] or 0) * k / _SCORES_PER_BATCH),
    )


def _group_by_tile(
    df: DataFrame, cells: DataFrame, side: str, other_side: str
) -> GroupedData:
    """Group one side by tile, hashing each row to one `side` block and replicating it to every `other_side` block."""
    tiled = df.join(cells, "cell").selectExpr(
        *df.columns,
        f"pmod(xxhash64(vec_id), {side}_blocks) AS {side}_block",
        f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
    )
    return tiled.groupBy("cell", "query_block", "row_block")


def _find_top_k_pairs(
    query_table: pa.Table,
    stored: pa.Table | pa.RecordBatch,
    buckets: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return each query's top `k` rows across `buckets`, each a pair of query indices and row indices to compare.

    Candidates are shortlisted by matrix multiplication. Its rounding depends on a row's position, so candidates are
    rescored pairwise to give identical vectors identical scores in every task.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_table) and len(stored):
        query_ids = query_table["vec_id"].to_numpy()
        queries = _to_float64_matrix(query_table)
        ids = stored["vec_id"].to_numpy()
        vectors = _to_float64_matrix(stored)
        tolerance = (
            _ROUNDING_TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        )
        # Track k + 1 scores, since one may belong to the query's own row.
        top_scores = np.full((len(queries), k + 1), -np.inf)
        candidates = []
        for bucket_queries, bucket_rows in (
            bucket for bucket in buckets if len(bucket[1])
        ):
            for chunk in np.array_split(
                bucket_queries,
                ceil(len(bucket_queries) * len(bucket_rows) / _SCORES_PER_BATCH),
            ):
                scores = queries[chunk] @ vectors[bucket_rows].T
                top_scores[chunk] = np.partition(
                    np.hstack([top_scores[chunk], scores]), -k - 1
                )[:, -k - 1 :]
                row, column = np.nonzero(
                    scores >= (top_scores[chunk, 0] - tolerance[chunk])[:, None]
                )
                candidates.append(
                    (chunk[row], bucket_rows[column], scores[row, column])
                )
        thresholds = top_scores[:, 0] - tolerance
        for candidate_queries, candidate_rows, candidate_scores in candidates:
            pairs = np.stack([candidate_queries, candidate_rows])[
                :, candidate_scores >= thresholds[candidate_queries]
            ]
            for query_idx, row in np.array_split(
                pairs,
                1 + pairs.shape[1] * queries.shape[1] // _SCORES_PER_BATCH,
                axis=1,
            ):
                results.append(
                    (
                        query_ids[query_idx],
                        ids[row],
                        (queries[query_idx] * vectors[row]).sum(axis=1),
                    )
                )
    query_ids, _, ids, scores = _select_top_k(
        *map(np.concatenate, zip(*results, strict=True)), k
    )
    starts, counts = find_runs(query_ids)
    return pa.table(
        {
            "query_id": query_ids[starts],
            "vec_ids": to_lists(ids, counts),
            "scores": to_lists(scores, counts),
        }
    )


def _merge_candidates(candidates: DataFrame, k: int, groups: int) -> DataFrame:
    """Merge each query's candidate lists into its top `k`, hashing the queries into at least `groups` groups."""

    def merge_group(table: pa.Table) -> pa.Table:
        (ids, counts), (scores, _) = flatten_lists(table["vec_ids"]), flatten_lists(
            table["scores"]
        )
        columns = _select_top_k(
            np.repeat(table["query_id"].to_numpy(), counts), ids, scores, k
        )
        return pa.table(list(columns), ["query_id", "rank", "vec_id", "score"])

    groups = max(
        groups, int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    grouped = candidates.withColumn(
        "group", F.pmod(F.xxhash64("query_id"), F.lit(groups))
    )
    return map_groups(grouped, ["group"], merge_group, _RESULT_SCHEMA)


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query id, rank, id and score arrays for each query's top `k` distinct ids, excluding self-matches."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[(query_ids != ids)[order]]
    order = order[
        ~pd.DataFrame({"query": query_ids[order], "id": ids[order]})
        .duplicated()
        .to_numpy()
    ]
    ranks = concat_ranges(1, find_runs(query_ids[order])[1]).astype(np.int32)
    top_idx = order[ranks <= k]
    return query_ids[top_idx], ranks[ranks <= k], ids[top_idx], scores[top_idx]

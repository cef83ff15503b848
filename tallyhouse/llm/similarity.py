"""Cluster similar text chunks as the connected components of all pairs whose shingle sets meet a Jaccard threshold.

MinHash LSH generates candidate pairs, odd sketches prefilter them and the full sets verify them. The pairs in a bucket
are never materialized, yet no pair that could merge two clusters is skipped:

1. Chunks with identical shingle sets are deduplicated into one candidate.
2. Each bucket member is compared with the bucket's centre, which links most near-duplicates in linear time.
3. For buckets that still span several clusters, a semi-join on the sketches finds members that may match a member of
   another cluster. These are compared exactly, in bounded-size tiles that each return a spanning forest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import flatten_lists, to_lists, to_matrix
from tallyhouse.llm.components import find_connected_components, find_component_roots
from tallyhouse.llm.hashed import find_shared_entries
from tallyhouse.llm.sketches import (
    SETS_PER_BATCH,
    Banding,
    ShingleSets,
    hamming_distance,
    sketch_error,
    sketch_similarity,
)
from tallyhouse.llm.tasks import Batches, map_batches, map_groups, slice_text_batches
from tallyhouse.llm.words import TokenizedTexts, tokenize_whitespace
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize, materialize_with_metrics, release

_SCREEN_MARGIN_ERRORS = 6
_SHINGLES_PER_PRODUCT = 4096
_SUMMARY_COLUMNS = ("n_shingles", "sketch", "parity")

# Returns a (5, num_chunks) array with rows: text index, first word, stop word (exclusive), start offset, end offset.
Chunker = Callable[[TokenizedTexts], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Chunk matching settings: Jaccard threshold, shingle size, LSH banding, and block sizes for sketches and sets."""

    threshold: float
    shingle_words: int
    banding: Banding
    sketches_per_block: int = 512
    sets_per_block: int = 128

    def holds(
        self, intersection_size: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets meet the Jaccard threshold, cross-multiplying to avoid rounding errors."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size * ratio.denominator
            >= (total_size - intersection_size) * ratio.numerator
        )

    def may_hold(self) -> Column:
        """Check whether candidates `a` and `b` could meet the threshold, based on their bitmaps."""
        min_estimate = self.threshold - _SCREEN_MARGIN_ERRORS * sketch_error(
            self.threshold
        )
        estimate = F.greatest(sketch_similarity("a.sketch", "b.sketch"), F.lit(0.0))
        total_size = F.col("a.n_shingles") + F.col("b.n_shingles")
        max_intersection_size = (
            total_size - hamming_distance("a.parity", "b.parity")
        ) / 2
        return (estimate >= min_estimate) & self.holds(
            max_intersection_size, total_size
        )


def cluster_similar_chunks(
    docs_df: DataFrame, chunker: Chunker, config: SimilarityConfig
) -> DataFrame:
    """Return one row per chunk: doc_id, start, end, n_shingles and `first`, the minimum (doc_id, start) in its cluster.

    A chunk with no words or a null doc_id forms a singleton cluster.
    """
    docs_df = docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chunks_df, metrics = materialize_with_metrics(
        _compute_chunk_signatures(docs_df, chunker, config), pieces=F.count("*")
    )
    is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    chunk_id = F.struct("doc_id", "start")
    distinct_sets_df = materialize(
        chunks_df.filter(is_eligible)
        .groupBy("key", "check")
        .agg(F.min(chunk_id).alias("first"))
    )

    buckets_df = materialize(
        _find_shared_buckets(
            chunks_df.filter(is_eligible), metrics["pieces"] * config.banding.bands
        )
    )
    candidates_df = materialize(
        _load_candidates(
            docs_df,
            distinct_sets_df.join(buckets_df, "key", "left_semi"),
            chunker,
            config,
        )
    )
    clusters_df = _cluster_candidates(buckets_df, candidates_df, config)

    clustered_df = clusters_df.join(
        candidates_df.select(F.col("key").alias("node"), "key", "check", "first"),
        "node",
    )
    representatives_df = clustered_df.groupBy("component").agg(
        F.min("first").alias("head")
    )
    representatives_df = materialize(
        clustered_df.join(materialize(representatives_df), "component").select(
            "key", "check", "head"
        )
    )
    release(buckets_df, candidates_df)
    assignments_df = distinct_sets_df.join(
        representatives_df, ["key", "check"], "left"
    ).selectExpr("key", "check", "nvl(head, first) AS first")
    return chunks_df.join(materialize(assignments_df), ["key", "check"], "left").select(
        "doc_id",
        "start",
        "end",
        "n_shingles",
        F.when(is_eligible, F.col("first")).otherwise(chunk_id).alias("first"),
    )


def _shingle_chunks(
    batches: Batches, chunker: Chunker, config: SimilarityConfig
) -> Iterator[tuple[pa.RecordBatch, dict[str, pa.Array], ShingleSets]]:
    """Yield the source documents, locations (doc_id, start, end) and shingle sets for each batch of chunks."""
    for doc_batch in slice_text_batches(batches):
        words = tokenize_whitespace(doc_batch["text"])
        chunks = chunker(words)
        for offset in range(0, chunks.shape[1], SETS_PER_BATCH):
            doc_indices, word_starts, word_ends, starts, ends = chunks[
                :, offset : offset + SETS_PER_BATCH
            ]
            locations = {
                "doc_id": doc_batch["doc_id"].take(doc_indices),
                "start": pa.array(starts),
                "end": pa.array(ends),
            }
            yield doc_batch, locations, ShingleSets.of(
                words.hashes, word_starts, word_ends, config.shingle_words
            )


def _compute_chunk_signatures(
    docs_df: DataFrame, chunker: Chunker, config: SimilarityConfig
) -> DataFrame:
    """Compute each chunk's two-part shingle set fingerprint (`key`, `check`) and its LSH bucket in each band."""

    def compute_signatures(batches: Batches) -> Batches:
        for _, locations, shingle_sets in _shingle_chunks(batches, chunker, config):
            key, check = shingle_sets.fingerprints()
            bands = to_lists(shingle_sets.band_hashes(config.banding))
            yield pa.record_batch(
                {
                    **locations,
                    "n_shingles": shingle_sets.sizes,
                    "key": key,
                    "check": check,
                    "bands": bands,
                }
            )

    schema = "doc_id long, start long, end long, n_shingles long, key long, check long, bands array<long>"
    return map_batches(docs_df, compute_signatures, schema)


def _find_shared_buckets(chunks_df: DataFrame, expected_entries: int) -> DataFrame:
    """Return the `key` and shared `buckets` of each set that collides with a different set in an LSH bucket."""

    def generate_entries(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            keys, first_indices = np.unique(batch["key"].to_numpy(), return_index=True)
            bands = to_matrix(batch["bands"])[first_indices]
            yield np.stack([bands.ravel(), np.repeat(keys, bands.shape[1])])

    members_df = find_shared_entries(
        chunks_df.select("key", "bands"),
        generate_entries,
        ["bucket", "key"],
        expected_entries,
    )
    return members_df.groupBy("key").agg(F.collect_set("bucket").alias("buckets"))


def _load_candidates(
    docs_df: DataFrame,
    requested_sets_df: DataFrame,
    chunker: Chunker,
    config: SimilarityConfig,
) -> DataFrame:
    """Compute the shingles and bitmaps of each requested set from its first chunk, in a second pass over the texts."""

    def build_candidates(batches: Batches) -> Batches:
        for doc_batch, locations, shingle_sets in _shingle_chunks(
            batches, chunker, config
        ):
            key, check = shingle_sets.fingerprints()
            chunks = pa.table(
                {**locations, "key": key, "check": check, "at": np.arange(len(key))}
            )
            requested = pa.Table.from_struct_array(doc_batch["asked"].flatten())
            chunks = chunks.join(
                requested,
                requested.column_names,
                join_type="left semi",
                use_threads=False,
            )
            shingle_sets = shingle_sets.take(chunks["at"].to_numpy())
            columns = {
                **{name: chunks[name] for name in ("key", "check", "doc_id", "start")},
                "n_shingles": shingle_sets.sizes,
                "sketch": to_lists(shingle_sets.odd_sketches()),
                "parity": to_lists(shingle_sets.member_parities()),
                "shingles": to_lists(
                    shingle_sets.values.view(np.int64), shingle_sets.sizes
                ),
            }
            yield from pa.table(columns).to_batches()

    requests_by_doc_df = requested_sets_df.groupBy("first.doc_id").agg(
        F.collect_list(F.struct("first.*", "key")).alias("asked")
    )
    matched_docs_df = docs_df.join(
        broadcast_if_small(requests_by_doc_df, 64 + 40 * F.size("asked")), "doc_id"
    )
    schema = (
        "key long, check long, doc_id long, start long, n_shingles long,"
        " sketch array<long>, parity array<long>, shingles array<long>"
    )
    candidates_df = map_batches(matched_docs_df.distinct(), build_candidates, schema)
    return candidates_df.select(
        "key",
        "check",
        F.struct("doc_id", "start").alias("first"),
        *_SUMMARY_COLUMNS,
        "shingles",
    )


def _cluster_candidates(
    buckets_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the key (as `node`) and connected `component` of each candidate that has a match."""
    clusters_df = find_connected_components(
        _find_edges_to_centres(buckets_df, candidates_df, config)
    )
    cross_cluster_df, metrics = materialize_with_metrics(
        _find_cross_cluster_candidates(buckets_df, candidates_df, clusters_df, config),
        n=F.count("*"),
    )
    if not metrics["n"]:
        return clusters_df
    known_edges_df = clusters_df.filter("node != component").toDF("a", "b")
    return find_connected_components(
        known_edges_df.union(
            _find_edges_within_tiles(cross_cluster_df, candidates_df, config)
        )
    )


def _find_edges_to_centres(
    buckets_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges between each bucket's members and its centre.

    The centre is the member with the most shared buckets, since it is the most likely to match.
    """
    members_df = buckets_df.select(
        "key", F.size("buckets").alias("reach"), F.explode("buckets").alias("bucket")
    )
    centres_df = members_df.groupBy("bucket").agg(
        F.max(F.struct("reach", "key"))["key"].alias("centre")
    )
    pairs_df = (
        members_df.join(broadcast_if_small(centres_df), "bucket")
        .filter("key != centre")
        .select("key", "centre")
    )
    sets_df = candidates_df.select("key", F.struct(*_SUMMARY_COLUMNS, "shingles"))
    set_pairs_df = (
        pairs_df.distinct()
        .join(sets_df.toDF("key", "a"), "key")
        .join(sets_df.toDF("centre", "b"), "centre")
    )
    intersection_size = F.size(F.array_intersect("a.shingles", "b.shingles")).cast(
        "long"
    )
    is_match = F.when(
        config.may_hold(),
        config.holds(intersection_size, F.col("a.n_shingles") + F.col("b.n_shingles")),
    )
    return set_pairs_df.filter(is_match).selectExpr("key AS a", "centre AS b")


def _find_cross_cluster_candidates(
    buckets_df: DataFrame,
    candidates_df: DataFrame,
    clusters_df: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return members whose bitmaps indicate a possible match with a member of another cluster in the same bucket."""
    with_component_df = buckets_df.join(
        clusters_df.withColumnRenamed("node", "key"), "key", "left"
    )
    members_df = materialize(
        with_component_df.selectExpr(
            "explode(buckets) AS bucket", "key", "nvl(component, key) AS component"
        )
    )
    blocks_df = _assign_blocks(members_df, config.sketches_per_block)
    blocks_df = materialize(
        blocks_df.join(candidates_df.select("key", *_SUMMARY_COLUMNS), "key")
    )
    tiles_df = blocks_df.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("faces") - 1))
    )
    same_tile = F.expr(
        "a.bucket = b.bucket AND a.block = b.facing AND a.facing = b.block"
    )
    join_condition = (
        same_tile & F.expr("a.component != b.component") & config.may_hold()
    )
    cross_cluster_df = tiles_df.alias("a").join(
        tiles_df.alias("b").hint("merge"), join_condition, "left_semi"
    )
    return cross_cluster_df.select("bucket", "key", "component").distinct()


def _assign_blocks(members_df: DataFrame, block_size: int) -> DataFrame:
    """Return members of multi-cluster buckets with their `block` and `faces`, the number of blocks to compare against.

    The last blocks are reserved for the largest cluster and need not be compared with each other, so a large cluster
    of near-duplicates plus a few unrelated members takes linear time.
    """
    cluster_sizes_df = members_df.groupBy("bucket", "component").count()
    largest_cluster = F.max(F.struct("count", "component")).alias("largest")
    bucket_stats_df = cluster_sizes_df.groupBy("bucket").agg(
        largest_cluster, F.sum("count").alias("members")
    )
    multi_cluster_df = bucket_stats_df.filter("members > largest.count").selectExpr(
        "bucket",
        "largest.component AS main",
        f"ceil(largest.count / {block_size}) AS main_blocks",
        f"ceil((members - largest.count) / {block_size}) AS other_blocks",
    )
    return members_df.join(broadcast_if_small(multi_cluster_df), "bucket").selectExpr(
        *members_df.columns,
        "if(component = main, other_blocks + pmod(key, main_blocks), pmod(key, other_blocks)) AS block",
        "if(component = main, other_blocks, other_blocks + main_blocks) AS faces",
    )


def _find_edges_within_tiles(
    members_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the members of each tile (pair of blocks) exactly and return a spanning forest of the matches."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        keys, (shingles, sizes) = tile["key"].to_numpy(), flatten_lists(
            tile["shingles"]
        )
        adjacency = config.holds(
            _intersection_sizes(shingles, sizes), sizes[:, None] + sizes
        )
        roots = keys[
            find_component_roots(len(keys), *np.nonzero(np.triu(adjacency, 1)))
        ]
        return pa.table({"a": keys, "b": roots}).filter(keys != roots)

    with_shingles_df = _assign_blocks(members_df, config.sets_per_block).join(
        candidates_df.select("key", "shingles"), "key"
    )
    tiles_df = with_shingles_df.selectExpr(
        "*", "explode(sequence(0, faces - 1)) AS facing"
    ).selectExpr(
        "bucket",
        "least(block, facing) AS low",
        "greatest(block, facing) AS high",
        "key",
        "shingles",
    )
    return map_groups(
        tiles_df, ["bucket", "low", "high"], build_spanning_forest, "a long, b long"
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying the incidence matrix by its transpose."""
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    num_shared = np.count_nonzero(frequencies > 1)
    for start in range(0, num_shared, _SHINGLES_PER_PRODUCT):
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(sizes), min(_SHINGLES_PER_PRODUCT, num_shared - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections

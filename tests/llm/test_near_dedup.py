"""Test near-duplicate clusters against all-pairs comparison, and sketches against their theoretical accuracy."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, sql
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.near_dedup import (
    drop_near_duplicates,
    cluster_near_duplicates,
    whole_texts,
)
from tallyhouse.llm.similarity import SimilarityConfig, cluster_similar_chunks
from tallyhouse.llm.sketches import (
    Banding,
    ShingleSets,
    sketch_error,
    sketch_similarity,
    tune_banding,
)
from tallyhouse.llm.words import tokenize_whitespace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    documents,
    replace_random_words,
    generate_words,
    sample_dir,
    build_shingles,
)
from tests.support import assert_rows_equal, make_df, collect_rows, run_sql


def build_shingle_sets(texts: list[str]) -> ShingleSets:
    words = tokenize_whitespace(pa.array(texts))
    return ShingleSets.of(words.hashes, words.bounds[:-1], words.bounds[1:], 5)


def test_clusters_match_brute_force(strained):
    variants = [
        " ".join(replace_random_words(generate_words(1, 120), seed, 1 + seed % 4))
        for seed in range(1, 80)
    ]
    chain = [" ".join(generate_words(2, 400)[i : i + 100]) for i in range(0, 200, 6)]
    threshold_cases = [
        " ".join(generate_words(seed, count))
        for seed, count in [(3, 24), (3, 21), (4, 23), (4, 20)]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        *chain,
        *threshold_cases,
        *[variants[0].upper()] * 40,
    ]
    rows = list(zip(Random(5).sample(range(-500, 500), len(texts)), texts, strict=True))
    cluster_ids = brute_force_clusters(
        {doc_id: build_shingles(text) for doc_id, text in rows}, "0.85"
    )
    rows += rows[20:23]

    clusters_df = cluster_near_duplicates(
        documents(strained, [*rows, (None, variants[0])]), 0.85
    )
    expected = [
        (
            doc_id,
            len(build_shingles(text)),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(clusters_df, [*expected, (None, 116, None, True)])


def test_finds_pairs_not_involving_bucket_representative_across_blocks(spark):
    # All twelve pairs share most words and collide in LSH buckets, but only texts within a pair meet the threshold.
    texts = [
        " ".join(
            generate_words(1, 300)
            + generate_words(10 + i // 2, 30)
            + generate_words(50 + i, 1)
        )
        for i in range(24)
    ]
    config = SimilarityConfig(
        0.95, 5, Banding(bands=3, rows=1), sketches_per_block=5, sets_per_block=4
    )
    clusters_df = cluster_similar_chunks(
        documents(spark, enumerate(texts)), whole_texts, config
    )
    assert_rows_equal(
        collect_rows(clusters_df, "doc_id", "first.doc_id"),
        [(i, i - i % 2) for i in range(24)],
    )


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = " ".join(generate_words(1, 90))
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (9, text),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        collect_rows(deduplicated_df, "doc_id", "text"),
        [(3, text), (5, None), (6, ""), (None, text)],
    )


def test_sample_documents_match_reference_sql(spark):
    expected_dtypes, expected_rows = run_sql(sql.NEAR_DUPLICATES, sample_dir())
    result_df = queries.near_duplicates(spark, sample_dir())
    assert result_df.dtypes == expected_dtypes
    assert_rows_equal(result_df, expected_rows)


def test_odd_sketch_error_matches_theory(spark):
    texts = [
        " ".join(generate_words(seed, 1004)[start : start + 929])
        for seed in range(150)
        for start in (0, 75)
    ]
    sketches = build_shingle_sets(texts).odd_sketches().tolist()
    pairs_df = make_df(
        spark,
        zip(sketches[::2], sketches[1::2], strict=True),
        "a array<long>, b array<long>",
    )
    estimates = np.array(collect_rows(pairs_df.select(sketch_similarity("a", "b"))))
    assert estimates.mean() == pytest.approx(0.85, abs=0.004)
    assert estimates.std() == pytest.approx(sketch_error(0.85), rel=0.2)


def test_lsh_bands_collide_independently_at_expected_rate():
    banding = tune_banding(0.8, 1e-6, 256)
    assert (
        banding.miss_chance(0.8)
        <= 1e-6
        < Banding(banding.bands - 1, banding.rows).miss_chance(0.8)
    )
    texts = [
        " ".join(generate_words(seed, 104)[start : start + 94])
        for seed in range(500)
        for start in (0, 10)
    ]
    bands = build_shingle_sets(texts).band_hashes(banding)
    collisions = (bands[::2] == bands[1::2]).sum(axis=1)
    collision_prob = 0.8**banding.rows
    assert collisions.mean() == pytest.approx(banding.bands * collision_prob, rel=0.05)
    assert collisions.var() == pytest.approx(
        banding.bands * collision_prob * (1 - collision_prob), rel=0.25
    )


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_connected_components_are_independent_of_partition_size(spark, links_per_task):
    chain = Random(7).sample(range(-60, 60), 120)
    star = list(range(399, 359, -1))
    edges_df = make_df(
        spark,
        [*pairwise(chain), *[(star[0], leaf) for leaf in star[1:]]],
        "a long, b long",
    )
    assert_rows_equal(
        find_connected_components(edges_df, links_per_task),
        [(node, min(nodes)) for nodes in (chain, star) for node in nodes],
    )

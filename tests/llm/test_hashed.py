"""Test packed hash counting and matching against a Python reference, with a hot key on a third of the rows."""

from collections import Counter, defaultdict

import numpy as np

from tallyhouse.llm.hashed import count_values, find_shared_entries
from tests.support import assert_rows_equal, collect_rows


def skewed_df(spark):
    return spark.range(-15_000, 15_000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 7, xxhash64(pmod(hash(id), 30000))) AS hash",
        "id DIV 2 AS owner",
    )


def test_value_counts_are_exact(strained):
    df = skewed_df(strained)
    counts_df = count_values(
        df,
        lambda batches: (batch["hash"].to_numpy() for batch in batches),
        expected=10**9,
    )
    assert_rows_equal(
        counts_df, Counter(value for value, _ in collect_rows(df)).items()
    )


def test_hot_key_matches_are_distributed_across_partitions(strained):
    df = skewed_df(strained)
    owners_by_hash = defaultdict(set)
    for value, owner in (entries := collect_rows(df)):
        owners_by_hash[value].add(owner)
    min_owner = {
        value: min(owners)
        for value, owners in owners_by_hash.items()
        if len(owners) > 1
    }

    shared_df = find_shared_entries(
        df,
        lambda batches: (np.stack(batch.columns) for batch in batches),
        df.columns,
        10**7,
    )
    actual = collect_rows(shared_df.selectExpr("*", "spark_partition_id()"))
    expected = [
        (value, owner, owner == min_owner[value])
        for value, owner in entries
        if value in min_owner
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    hot_rows_per_partition = Counter(
        partition_id for value, _, _, partition_id in actual if value == 7
    )
    assert max(hot_rows_per_partition.values()) < 0.6 * hot_rows_per_partition.total()

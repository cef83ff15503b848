"""Tests for skewed joins, as-of joins and validity periods."""

from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.returns import returns_by_sale_month
from tallyhouse.operators import joins
from tallyhouse.operators.timelines import asof_join, build_validity_periods
from tallyhouse.sources.layers import overwrite_layer
from tests.support import assert_rows_equal, make_df, get_physical_plan


def random_time(rng: Random) -> datetime | None:
    return (
        datetime(2023, 1, 1) + timedelta(days=9 * rng.randrange(40))
        if rng.random() > 0.05
        else None
    )


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    facts = session.range(50_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "hash(id) AS payload"
    )
    joined = joins.lookup(facts, facts.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined)
    aggregated = joined.groupBy("key", "payload").agg(F.sum("count"))
    assert aggregated.collect() and "skew=true" in get_physical_plan(aggregated)


def test_hot_customer_product_key_is_spread_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = session.range(50_000, numPartitions=8).selectExpr(
        "if(id % 5 > 0, 7, id + 8) AS customer_id",
        "'A' AS stock_code",
        "timestampadd(MINUTE, int(id * 20), timestamp_ntz '2022-01-01') AS invoice_ts",
        "if(id % 9 = 0, -1, 2) AS quantity",
    )
    monthly_returns = returns_by_sale_month(lines)
    partition_sizes, node = [], monthly_returns._jdf.queryExecution().executedPlan()
    while node.children().size():
        assert node.children().size() == 1
        if node.nodeName() == "Exchange":
            partition_sizes.append(
                [len(rows) for rows in node.execute().toJavaRDD().glom().collect()]
            )
        node = node.children().head()
    assert sum(partition_sizes[-1]) == 50_000
    assert max(map(max, partition_sizes)) < 40_000 / 2


def test_global_aggregates_are_attached_without_a_join(spark):
    df = spark.range(3)
    actual = joins.attach_global_aggregates(
        df, df.agg(F.max("id").alias("top"), F.count("*").alias("size"))
    )
    assert_rows_equal(actual, [(0, 2, 3), (1, 2, 3), (2, 2, 3)])
    assert "Join" not in get_physical_plan(actual)


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_stream_lookup_broadcasts_only_below_its_limit(
    spark, tmp_path, limit, strategy
):
    overwrite_layer(
        make_df(spark, [("a", 1), ("b", 2)], "key string, price int"), str(tmp_path)
    )
    records = [(key, record_id) for record_id, key in enumerate("aaaaaaaabz")]
    df = make_df(spark, records, "key string, id int")
    actual = joins.stream_lookup(
        df, str(tmp_path), ["key"], {"price": "known"}, "id", broadcast_limit=limit
    )
    assert_rows_equal(
        actual,
        [(key, record_id, {"a": 1, "b": 2}.get(key)) for key, record_id in records],
    )
    assert strategy in get_physical_plan(actual)


def test_filter_new_records_uses_null_safe_equality(strained):
    batch = make_df(
        strained, [(1, None), (None, None), (2, None), (3, "x")], "a int, b string"
    )
    history = make_df(
        strained, [(1, None), (1, None), (None, None), (2, "")], "a int, b string"
    )
    assert_rows_equal(
        joins.filter_new_records(batch, history, ["a", "b"]), [(2, None), (3, "x")]
    )


def test_asof_join_matches_linear_search(strained):
    rng = Random(5)
    keys = [1, 1, 1, 1, 2, 3, None]
    events = [
        (rng.choice(keys), random_time(rng), rng.choice([None, *range(5)]))
        for _ in range(60)
    ]
    probes = [(rng.choice([*keys, 4]), random_time(rng)) for _ in range(300)]

    def find_latest_event(key, time):
        candidates = [
            event[1:]
            for event in events
            if key and time and event[0] == key and event[1] and event[1] <= time
        ]
        return max(
            candidates,
            key=lambda event: (event[0], event[1] is not None, -(event[1] or 0)),
            default=(None, None),
        )

    actual = asof_join(
        make_df(strained, probes, "key int, time timestamp_ntz"),
        make_df(strained, events, "key int, time timestamp_ntz, value int"),
        ["key"],
        "time",
        ["value"],
        into="event",
    )
    expected = [(*probe, *find_latest_event(*probe)) for probe in probes]
    assert_rows_equal(
        actual.select("key", "time", "event.time", "event.value"), expected
    )


def test_validity_periods_match_reference_implementation(strained):
    rng = Random(6)
    rows = [
        (rng.choice([1, 1, 2, 3]), random_time(rng), rng.choice([*"bbbba", None]))
        for _ in range(200)
    ]
    expected = []
    for key in (1, 2, 3):
        min_value_by_time = dict(
            sorted(
                (row[1:] for row in rows if row[0] == key and all(row)), reverse=True
            )
        )
        starts = [
            next(run)
            for _, run in groupby(sorted(min_value_by_time), key=min_value_by_time.get)
        ]
        expected += [
            (key, start, end, min_value_by_time[start])
            for start, end in pairwise([*starts, None])
        ]
    df = make_df(strained, rows, "key int, time timestamp_ntz, value string")
    assert_rows_equal(build_validity_periods(df, ["key"], "time", "value"), expected)

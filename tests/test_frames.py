"""Tests for DataFrame reshaping helpers."""

from pyspark.sql import functions as F

from tallyhouse.operators import frames
from tests.support import collect_rows


def test_explode_range_sizes_partitions_by_output_rows(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 5_000)
    exploded_df = frames.explode_range(spark.range(2_000), "50", "place")
    sizes = [
        size
        for (size,) in collect_rows(
            exploded_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(sizes) == 100_000
    assert max(sizes) < 2 * 5_000

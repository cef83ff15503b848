"""Join helpers that handle skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.repeats import BloomFilter, fingerprints
from tallyhouse.sources.filesystem import SharedPath
from tallyhouse.sources.layers import read_layer
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024
IN_MEMORY_LIMIT_BYTES = 32 * 1024 * 1024
STREAM_SALTS = 32
SMALL_BATCH_ROWS = 100_000


def attach_global_aggregates(df: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Add a single-row DataFrame's columns to every row, using a scalar subquery (run once) instead of a join."""
    subquery = aggregates.select(F.struct(*aggregates.columns)).scalar()
    return df.withColumn("_global", subquery).select(*df.columns, "_global.*")


def lookup(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed facts to a lookup table derived per key.

    The lookup table is materialized first, so Spark knows its actual size and broadcasts it only if it is under
    the session threshold. Otherwise both sides are shuffled immediately before the join, the only plan shape in
    which adaptive query execution (AQE) splits a skewed key. Joining directly to an aggregate would leave that
    key in a single task.

    AQE also skips skew handling if a downstream operator could reuse the join's partitioning. To prevent this,
    the join uses temporary copies of the join keys and drops them afterwards.
    """
    key_aliases = {f"_key_{i}": key for i, key in enumerate(keys)}
    right = materialize(lookup_df).withColumnsRenamed(
        {key: alias for alias, key in key_aliases.items()}
    )
    left = facts.select(
        *[F.col(key).alias(alias) for alias, key in key_aliases.items()], "*"
    )
    return left.join(right, list(key_aliases), how).drop(*key_aliases)


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int = 64, limit: int = IN_MEMORY_LIMIT_BYTES
) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if the sum of `row_bytes` is at most `limit`.

    If it is larger, or the session has broadcasts disabled, no hint is added and it is left to a shuffle join.
    """
    materialized, metrics = materialize_with_metrics(df, size=F.sum(F.lit(row_bytes)))
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        F.broadcast(materialized)
        if broadcast_enabled and (metrics["size"] or 0) <= limit
        else materialized
    )


def stream_lookup(
    stream: DataFrame,
    table_path: str,
    keys: Sequence[str],
    column_mapping: Mapping[str, str],
    salt_by: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left join a stream to a static table, adding the columns in `column_mapping` under their new names.

    Unmatched keys get nulls. The table is broadcast if its files are small. Otherwise the join keys are salted,
    since streaming queries cannot rely on AQE to handle skew.
    """
    spark = stream.sparkSession
    lookup_df = (
        read_layer(spark, table_path)
        .select(*keys, *column_mapping)
        .withColumnsRenamed(dict(column_mapping))
    )
    if SharedPath(spark, table_path).size() <= broadcast_limit:
        return stream.join(F.broadcast(lookup_df), list(keys), "left")
    salted = stream.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(STREAM_SALTS)))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], "left").drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality, keeping the key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def filter_new_records(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are absent from a much larger history, using null-safe equality.

    An anti-join cannot broadcast its left side and would shuffle the entire history. Filtering the history
    to the batch's keys first needs only a scan when the batch is small enough to broadcast.

    For larger batches, both sides are prefiltered with a Bloom filter so that only candidate matches are
    shuffled. Both inputs are read several times and should be materialized.
    """
    if (
        batch.select(*keys).dtypes != history.select(*keys).dtypes
        or batch.count() <= SMALL_BATCH_ROWS
    ):
        return _anti_join_history(batch, history, keys)
    batch_hashes = fingerprints(batch, keys)
    history_hashes = fingerprints(
        BloomFilter(batch_hashes, keys).suspects(history), keys
    )
    bloom = BloomFilter(
        history_hashes.distinct().join(
            batch_hashes.distinct().hint("merge"), "_print", "left_semi"
        ),
        keys,
    )
    return bloom.cleared(batch).unionByName(
        _anti_join_history(bloom.suspects(batch), bloom.suspects(history), keys)
    )


def _anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    existing_keys = join_null_safe(
        history.select(*keys), batch.select(*keys), keys, "left_semi"
    )
    return join_null_safe(batch, existing_keys.distinct(), keys, "left_anti")

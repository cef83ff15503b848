"""Bloom filter prefiltering, so that only candidate duplicates are shuffled and compared in full.

Fingerprints are only used to rule out matches. Hash collisions are resolved by comparing the actual values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.sources.scratch import materialize

# Up to this row count, a full shuffle is faster than the extra passes needed for prefiltering.
SCREEN_ABOVE_ROWS = 1_000_000
SCREEN_WORDS = 1 << 20

_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_print, {shift}) & 63))" for shift in (40, 46, 52)
)


def fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a 64-bit hash of each row's keys as `_print`. Hashes are comparable only if the key types match."""
    return df.select(F.xxhash64(*map(named, keys)).alias("_print"))


class BloomFilter:
    """A Bloom filter over `fingerprints`, materialized as a broadcastable table of at most `SCREEN_WORDS` rows.

    There are no false negatives. The false positive rate increases as the filter fills up.
    """

    def __init__(self, hashes: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._word = F.pmod("_print", F.lit(SCREEN_WORDS))
        self._words = materialize(
            hashes.groupBy(self._word.alias("_word")).agg(
                F.expr(f"bit_or({_MASK}) AS _bits")
            )
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys may be in the filter."""
        return self._marked(df).filter("_suspect").drop("_suspect")

    def cleared(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are definitely not in the filter."""
        return self._marked(df).filter("NOT _suspect").drop("_suspect")

    def _marked(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_print", F.xxhash64(*map(named, self._keys)))
        joined = hashed.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        return joined.select(
            *map(named, df.columns),
            F.expr(f"(({_MASK}) & ~nvl(_bits, 0L)) = 0 AS _suspect"),
        )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    merge: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
) -> DataFrame:
    """Return `merge(prepare(df))`, by default the distinct rows, avoiding a shuffle of rows known to be unique.

    `keys` are columns of `df` that always match for duplicates and rarely match otherwise. `prepare` must be a
    row-wise transformation, and `merge` must leave unique rows unchanged. `df` is read several times and must be
    deterministic.
    """
    if df.isStreaming or df.count() <= SCREEN_ABOVE_ROWS:
        return merge(prepare(df))
    duplicate_filter = BloomFilter(
        fingerprints(df, keys).groupBy("_print").count().filter("count > 1"), keys
    )
    return prepare(duplicate_filter.cleared(df)).unionByName(
        merge(prepare(duplicate_filter.suspects(df)))
    )

"""Deterministic row sampling: fold assignment and bounded training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo `num_folds`, equals `fold`. False for a null doc_id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def deterministic_uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a pseudorandom number in the open interval (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, limit: int, *keys: ColumnOrName) -> DataFrame:
    """Sample approximately `limit` rows by key hash, or return all rows if there are at most `limit`."""
    return df.filter(deterministic_uniform(*keys) * df.count() < limit)

"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

# 2^14 registers: at most 16 KiB per sketch and a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(values: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch for approximate distinct counts.

    Values are hashed first to support any column type and to count empty strings, which the sketch would skip.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(values), F.xxhash64(values)), _LOG2_REGISTERS
    )

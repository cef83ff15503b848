"""Expressions for binning values and mapping them to labels."""

from collections.abc import Hashable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none matches."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def fixed_bands(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Bin values into labelled (lower, upper] intervals between ascending edges. Return null if out of range."""
    value = as_column(value)
    bins = zip(labels, pairwise(edges), strict=True)
    return F.coalesce(
        *[
            F.when((value > lower) & (value <= upper), label)
            for label, (lower, upper) in bins
        ]
    )


def threshold_label(
    value: ColumnOrName, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose threshold is met or exceeded, otherwise `default`. Nulls are preserved."""
    value = as_column(value)
    conditions = {label: value >= threshold for label, threshold in thresholds.items()}
    return first_matching_label({**conditions, default: value.isNotNull()})


def map_labels(value: ColumnOrName, labels: Mapping[Hashable, object]) -> Column:
    """Look up a value in a literal map, returning null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values()))), value
    )

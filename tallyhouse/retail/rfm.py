"""Customer scoring and segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import elapsed_days
from tallyhouse.functions.labels import threshold_label
from tallyhouse.functions.numbers import total
from tallyhouse.operators.binning import (
    DEFAULT_BINS,
    attach_cuts,
    bin_from_cut,
    fit_cuts,
)
from tallyhouse.operators.joins import attach_global_aggregates
from tallyhouse.operators.quantiles import rank_values
from tallyhouse.retail.silver import filter_known_customers
from tallyhouse.sources.scratch import materialize

ACTIVITY_COLUMNS = ["customer_id", "last_purchase", "frequency", "monetary"]

# Maps each RFM measure to its score column.
SCORES = {"recency_days": "r_score", "frequency": "f_score", "monetary": "m_score"}

# Minimum total score for each value segment, and the fallback segment for lower scores.
SEGMENTS = {"VIP": 10, "Alto Valor": 7, "Medio": 5}
LOWEST_SEGMENT = "Baixo Valor"


def customer_activity(
    lines: DataFrame, sum_fn: Callable[[str], Column] = total
) -> DataFrame:
    """Aggregate each customer's last_purchase, frequency (invoice count) and monetary (net spend)."""
    return lines.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        sum_fn("line_total").alias("monetary"),
    )


def combine_activity(parts: DataFrame) -> DataFrame:
    """Merge partial activity aggregates per customer. The inputs must not count the same line or invoice twice."""
    return parts.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        total("frequency").alias("frequency"),
        total("monetary").alias("monetary"),
    )


def with_recency(
    activity: DataFrame, days_between: Callable[[str, str], Column] = elapsed_days
) -> DataFrame:
    """Add recency_days, the days from each customer's last purchase to the latest purchase in the dataset."""
    with_latest = attach_global_aggregates(
        activity, activity.agg(F.max("last_purchase").alias("latest"))
    )
    return with_latest.withColumn(
        "recency_days", days_between("last_purchase", "latest")
    ).drop("latest")


def rank_measures(customers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the three RFM measures and rank their values in one pass, grouped by `keys` and `measure`."""
    unpivoted = customers.unpivot(list(keys), list(SCORES), "measure", "value")
    return rank_values(unpivoted, "value", [*keys, "measure"])


def bin_to_score(measure: str, bin_number: Column) -> Column:
    """Convert a bin number to a score, reversing the scale for recency because fewer days are better."""
    return DEFAULT_BINS + 1 - bin_number if measure == "recency_days" else bin_number


def with_scores(customers: DataFrame, bins: Mapping[str, Column]) -> DataFrame:
    """Add the three RFM score columns, given each measure's bin."""
    return customers.withColumns(
        {
            score: bin_to_score(measure, bins[measure])
            for measure, score in SCORES.items()
        }
    )


def score_customers(customers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Score customers using adaptive quantile bins, either globally or within the groups defined by `keys`.

    A constant measure gets a null score, which counts as zero in rfm_total. `customers` is read twice.
    """
    cuts = fit_cuts(rank_measures(customers, keys), [*keys, "measure"])
    cuts_by_measure = cuts.groupBy(*keys).agg(
        F.expr("map_from_entries(collect_list((measure, adaptive))) AS cuts")
    )
    bins = {measure: bin_from_cut(measure, f"cuts['{measure}']") for measure in SCORES}
    scored = with_scores(attach_cuts(customers, cuts_by_measure, keys), bins).drop(
        "cuts"
    )
    return scored.withColumn(
        "rfm_total", sum(F.zeroifnull(score) for score in SCORES.values())
    )


def customer_rfm(lines: DataFrame, *, include_unknown: bool = True) -> DataFrame:
    """Compute RFM measures and scores per customer. Unknown customers, if included, count as a single customer."""
    activity = customer_activity(
        lines if include_unknown else filter_known_customers(lines)
    )
    return score_customers(with_recency(materialize(activity)))


def assign_value_segment() -> Column:
    """Map rfm_total to a value segment label."""
    return threshold_label("rfm_total", SEGMENTS, LOWEST_SEGMENT)

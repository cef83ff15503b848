"""Customer analytics: RFM scoring, segment migration and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    calendar_months_between,
    elapsed_days,
    month_key,
    month_start,
)
from tallyhouse.functions.numbers import percentage, total
from tallyhouse.operators.binning import (
    DEFAULT_BINS,
    bin_from_edges,
    fit_cuts,
    histogram,
)
from tallyhouse.operators.joins import attach_global_aggregates
from tallyhouse.retail import rfm
from tallyhouse.retail.silver import filter_known_customers, purchases
from tallyhouse.sources.scratch import materialize

NO_SEGMENT = "none"

# Approximate bin edges have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def compute_score_edges(customers: DataFrame) -> DataFrame:
    """Return the binning rule, edges, score and customer count for each RFM measure and bin."""
    ranked = rfm.rank_measures(customers)
    cuts = fit_cuts(ranked, ["measure"]).selectExpr("measure", "adaptive AS cut")
    bins = histogram(ranked, cuts, ["measure"], {"customers": F.col("copies")})
    score_exprs = [
        F.when(F.col("measure") == measure, rfm.bin_to_score(measure, F.col("bin")))
        for measure in rfm.SCORES
    ]
    score = F.coalesce(*score_exprs).alias("score")
    return bins.select(
        "measure", "bin", "rule", "lower_edge", "upper_edge", score, "customers"
    )


def score_within_country(customers: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute RFM scores for known customers within each home country."""
    with_country = filter_known_customers(customers).join(
        dim_customer.filter("country IS NOT NULL"), "customer_id"
    )
    scored = rfm.score_customers(materialize(with_country), ["country"])
    return scored.select("customer_id", "country", *rfm.SCORES.values(), "rfm_total")


def approximate_scores(customers: DataFrame) -> DataFrame:
    """Compute RFM scores using approximate quintile edges estimated in a single pass."""
    probabilities = [i / DEFAULT_BINS for i in range(1, DEFAULT_BINS)]
    edges = [
        F.percentile_approx(
            F.expr(f"double({measure})"), probabilities, _QUANTILE_ACCURACY
        ).alias(measure)
        for measure in rfm.SCORES
    ]
    with_edges = attach_global_aggregates(
        customers, customers.agg(F.struct(*edges).alias("edges"))
    )
    bins = {
        measure: bin_from_edges(
            f"double({measure})",
            [f"edges.{measure}[{index}]" for index in range(len(probabilities))],
        )
        for measure in rfm.SCORES
    }
    return rfm.with_scores(with_edges, bins).select(
        "customer_id", *rfm.SCORES, *rfm.SCORES.values()
    )


def build_monthly_snapshots(lines: DataFrame) -> DataFrame:
    """Build monthly snapshots of each customer's recency_days, frequency and monetary.

    Snapshots start in the customer's first active month and cover every month with any transactions.
    """
    invoices = (
        lines.filter("invoice_ts IS NOT NULL")
        .groupBy(
            "customer_id", "invoice_no", month_start("invoice_ts").alias("active_month")
        )
        .agg(
            F.max("invoice_ts").alias("last_purchase"),
            total("line_total").alias("spent"),
        )
    )
    first_invoice_month = F.min("active_month").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    monthly_activity = materialize(
        invoices.withColumn(
            "is_new",
            F.isnotnull("invoice_no") & (F.col("active_month") == first_invoice_month),
        )
        .groupBy("customer_id", "active_month")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.count_if("is_new").alias("new_invoices"),
            F.sum("spent").alias("spent"),
        )
    )
    # Each customer now has at most one row per month, so window partitions are small, as is the collected month list.
    month_ends = monthly_activity.groupBy(F.col("active_month").alias("month")).agg(
        F.max("last_purchase").alias("latest")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("active_month")
    cumulative_activity = monthly_activity.withColumns(
        {
            "frequency": F.sum("new_invoices").over(customer_window),
            "monetary": F.sum("spent").over(customer_window),
            "next_active": F.lead("active_month").over(customer_window),
        }
    )
    calendar = month_ends.agg(
        F.collect_list(F.struct("month", "latest")).alias("months")
    )
    forward_fill_months = "filter(months, m -> m.month >= active_month AND (next_active IS NULL OR m.month < next_active))"
    snapshots = attach_global_aggregates(cumulative_activity, calendar).selectExpr(
        "*", f"inline({forward_fill_months})"
    )
    recency = elapsed_days("last_purchase", "latest").alias("recency_days")
    return snapshots.select("customer_id", "month", recency, "frequency", "monetary")


def compute_segment_migration(lines: DataFrame) -> DataFrame:
    """Count customer transitions between value segments per month. All months are scored at once."""
    scored = rfm.score_customers(materialize(build_monthly_snapshots(lines)), ["month"])
    previous_segment = F.lag("segment", default=NO_SEGMENT).over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    return (
        scored.withColumn("segment", rfm.assign_value_segment())
        .select(
            month_key("month").alias("year_month"),
            previous_segment.alias("previous_segment"),
            "segment",
        )
        .groupBy("year_month", "previous_segment", "segment")
        .agg(F.count("*").alias("customers"))
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and revenue by monthly cohort and months since first purchase."""
    monthly_activity = (
        purchases(lines)
        .groupBy("customer_id", month_start("invoice_ts").alias("month"))
        .agg(F.sum("line_total").alias("revenue"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_activity = monthly_activity.groupBy(
        month_key("first_month").alias("cohort"),
        calendar_months_between("first_month", "month").alias("months_since"),
    ).agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    # The whole cohort is active in its first month, so the maximum customer count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("customers").over(Window.partitionBy("cohort"))
    )
    retention = percentage("customers", "cohort_size").alias("retention_pct")
    return with_cohort_size.select(
        "cohort", "months_since", "customers", "cohort_size", retention, "revenue"
    )

"""Detect anomalous invoices relative to each customer's order history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.sales import invoice_customer
from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import attach_global_aggregates, lookup
from tallyhouse.quality.audits import median_prices
from tallyhouse.sources.scratch import materialize

# Minimum standard deviation for each signal. Without this floor, a discount or an ordinary credit note
# would be flagged for customers whose invoices have very low variance.
SIGNALS = {"size": 0.3, "bulk": 0.3, "value": 0.3, "price": 0.5, "returns": 0.3}

# Weight of the global prior, as a pseudo-count of invoices. This gives new customers a baseline.
PRIOR_INVOICES = 5

# Signals in a customer's baseline are clipped to this many global standard deviations from the global mean.
_BASELINE_CLIP = 2.5

# Minimum absolute z-score for a single signal to be considered anomalous.
_Z_SCORE_THRESHOLD = 3


def compute_invoice_signals(lines: DataFrame) -> DataFrame:
    """Return one row per invoice with its customer, line_count, total and anomaly signals.

    `size`, `bulk` and `value` are the log-scaled line count, maximum absolute quantity and sum of absolute line
    totals. `price` is the maximum absolute log ratio of a unit price to its product's median, and `returns` is the
    fraction of lines that are returns.
    """
    with_medians = lookup(
        lines.filter("invoice_no IS NOT NULL"),
        median_prices(lines),
        ["stock_code"],
        "left",
    )
    return with_medians.groupBy("invoice_no").agg(
        invoice_customer(),
        F.count("*").alias("line_count"),
        total("line_total").alias("total"),
        F.expr("ln(count(*)) AS size"),
        F.expr("log1p(coalesce(max(abs(bigint(quantity))), 0)) AS bulk"),
        F.expr("log1p(coalesce(sum(abs(line_total)), 0)) AS value"),
        F.expr("coalesce(max(abs(ln(double(unit_price) / median_price))), 0) AS price"),
        F.expr("avg(int(is_return)) AS returns"),
    )


def score_invoices(lines: DataFrame) -> DataFrame:
    """Return each invoice with a z-score per signal, their L2 norm as `score`, and a `reason` if any is anomalous.

    Each invoice is compared with a leave-one-out baseline of the customer's invoices. Outliers in the baseline are
    clipped, so an invoice and its cancellation cannot mask each other by inflating the variance. `lines` is read twice.
    """
    invoices = _standardise_signals(materialize(compute_invoice_signals(lines)))
    sum_exprs = [
        F.struct(
            F.sum(_clip_signal(name)).alias("sum"),
            F.sum(_clip_signal(name) ** 2).alias("squares"),
        ).alias(f"own_{name}")
        for name in SIGNALS
    ]
    customer_stats = invoices.groupBy("customer_id").agg(
        F.count("*").alias("invoices"), *sum_exprs
    )
    scored = lookup(invoices, customer_stats, ["customer_id"]).select(
        "invoice_no", "customer_id", "line_count", "total", *map(_z_score, SIGNALS)
    )
    l2_norm = F.sqrt(sum(F.col(f"{name}_z") ** 2 for name in SIGNALS))
    return scored.withColumns({"score": l2_norm, "reason": _anomaly_reason()})


def _anomaly_reason() -> Column:
    """Return the strongest anomalous signal, or null. `value` depends on the others, so it is only a fallback."""
    candidates = [
        F.expr(f"struct(abs({name}_z) AS strength, '{name}' AS name)")
        for name in SIGNALS
        if name != "value"
    ]
    strongest = F.greatest(*candidates)
    return F.when(strongest["strength"] >= _Z_SCORE_THRESHOLD, strongest["name"]).when(
        F.abs("value_z") >= _Z_SCORE_THRESHOLD, "value"
    )


def _standardise_signals(invoices: DataFrame) -> DataFrame:
    """Standardise each signal by its global mean and standard deviation, which are kept in `all_<signal>`."""
    global_stats = [
        f"struct(avg({name}) AS mean, greatest(stddev_pop({name}), {min_stddev}D) AS spread) AS all_{name}"
        for name, min_stddev in SIGNALS.items()
    ]
    standardised_cols = {
        name: F.expr(f"({name} - all_{name}.mean) / all_{name}.spread")
        for name in SIGNALS
    }
    return attach_global_aggregates(
        invoices, invoices.selectExpr(*global_stats)
    ).withColumns(standardised_cols)


def _clip_signal(name: str) -> Column:
    return F.least(F.greatest(name, F.lit(-_BASELINE_CLIP)), F.lit(_BASELINE_CLIP))


def _z_score(name: str) -> Column:
    """Compute a standardised signal's per-customer leave-one-out z-score, with a prior of mean 0 and variance 1."""
    weight = F.col("invoices") - 1 + PRIOR_INVOICES
    mean = (F.col(f"own_{name}.sum") - _clip_signal(name)) / weight
    mean_square = (
        F.col(f"own_{name}.squares") - _clip_signal(name) ** 2 + PRIOR_INVOICES
    ) / weight
    stddev = F.greatest(
        F.sqrt(F.abs(mean_square - mean**2)),
        SIGNALS[name] / F.col(f"all_{name}.spread"),
    )
    return ((F.col(name) - mean) / stddev).alias(f"{name}_z")

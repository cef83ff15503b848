"""Customer churn prediction, spend prediction and RFM clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import JobError
from tallyhouse.functions.numbers import ratio, total
from tallyhouse.models.training import fit_linear_model, clip_probability, role
from tallyhouse.operators.joins import attach_global_aggregates
from tallyhouse.retail.silver import filter_known_customers, purchases
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

HORIZON_DAYS = 90
CLUSTERS = 4
MAX_KMEANS_ITERATIONS = 300

_TRAIN_FILTER = "role = 'train'"

# Number of orders in the last horizon at which a customer's recent spend and the model estimate get equal weight.
_SHRINKAGE_PRIOR_ORDERS = 20

_HISTORY_FEATURES = (
    "recency",
    "tenure",
    "orders",
    "spend",
    "recent_orders",
    "yearly_orders",
    # Recency relative to the customer's average interval between orders.
    "recency * orders / (tenure + 30)",
)
_CLUSTER_FEATURES = {
    "z_recency": "recency_days",
    "z_frequency": "frequency",
    "z_monetary": "monetary",
}


def get_purchases_with_age(
    lines: DataFrame, held_out_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return purchases with their `age` in days at a cutoff `held_out_days` before the latest invoice line.

    Purchases with a negative age fall in the holdout period used for evaluation. `lines` is scanned twice.
    """
    cutoff = lines.selectExpr(
        f"max(invoice_ts) - INTERVAL {held_out_days} DAYS AS cutoff"
    )
    age_minutes = "CAST(CAST(cutoff - invoice_ts AS INTERVAL MINUTE) AS bigint)"
    return (
        attach_global_aggregates(purchases(lines), cutoff)
        .withColumn("age", F.expr(f"{age_minutes} / (24 * 60)"))
        .drop("cutoff")
    )


def build_customer_examples(
    lines: DataFrame, held_out_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build one example, with a train/test role, per customer who made a purchase by the cutoff.

    `features` uses purchases up to the cutoff. The labels churned and actual_spend use purchases after it.
    """
    is_historical = F.expr("age >= 0")
    is_recent = F.expr(f"age BETWEEN 0 AND {HORIZON_DAYS}")
    # Key orders by invoice number and day, since invoice numbers can be missing or reused much later.
    orders = (
        get_purchases_with_age(lines, held_out_days)
        .groupBy("customer_id", "invoice_no", F.floor("age"))
        .agg(F.min("age").alias("age"), F.sum("line_total").alias("value"))
    )
    customers = orders.groupBy("customer_id").agg(
        F.min(F.when(is_historical, F.col("age"))).alias("recency"),
        F.max("age").alias("tenure"),
        F.count_if(is_historical).alias("orders"),
        total("value", is_historical).cast("double").alias("spend"),
        F.count_if(is_recent).alias("recent_orders"),
        total("value", is_recent).cast("double").alias("recent_spend"),
        F.count_if(F.expr("age BETWEEN 0 AND 365")).alias("yearly_orders"),
        F.bool_and(is_historical).alias("churned"),
        total("value", ~is_historical).alias("actual_spend"),
    )
    log_features = {
        f"feature_{index}": F.log1p(F.expr(feature))
        for index, feature in enumerate(_HISTORY_FEATURES)
    }
    examples = materialize(
        customers.filter("orders > 0").withColumns(
            {**log_features, "role": role("customer_id")}
        )
    )
    return (
        VectorAssembler(inputCols=list(log_features), outputCol="features")
        .transform(examples)
        .drop(*log_features)
    )


def _with_churn_probability(examples: DataFrame) -> DataFrame:
    model = fit_linear_model(examples.filter(_TRAIN_FILTER), "churned", "binomial")
    return (
        model.transform(examples)
        .withColumn("probability", clip_probability("prediction"))
        .drop("prediction")
    )


def predict_churn(examples: DataFrame) -> DataFrame:
    """Predict each customer's probability of making no purchase within the horizon, using logistic regression."""
    return _with_churn_probability(examples).select(
        "customer_id", "role", "churned", "probability"
    )


def predict_spend(examples: DataFrame) -> DataFrame:
    """Predict each customer's spend within the horizon."""
    return _with_predicted_spend(examples).select(
        "customer_id", "role", "actual_spend", "predicted_spend"
    )


def predict_customer_outlook(lines: DataFrame) -> DataFrame:
    """Return each customer's churn_probability and predicted_spend for the horizon after the latest invoice line.

    The models are trained on the last horizon with known outcomes, then applied to current customer features.
    """
    current_examples = build_customer_examples(lines, held_out_days=0).withColumn(
        "role", F.lit("current")
    )
    predictions = _with_predicted_spend(
        build_customer_examples(lines).unionByName(current_examples)
    ).filter("role = 'current'")
    return predictions.selectExpr(
        "customer_id", "probability AS churn_probability", "predicted_spend"
    )


def _with_predicted_spend(examples: DataFrame) -> DataFrame:
    """Add predicted_spend using a two-part model: purchase probability times spend given a purchase.

    Spend is fitted on a log scale, so the product is calibrated to the training set's actual total.
    Predictions for frequent buyers are weighted towards their own recent spend. They get correspondingly less
    weight in the calibration, so that one very large account cannot distort it.
    """
    train_buyers = examples.filter(f"{_TRAIN_FILTER} AND NOT churned").withColumn(
        "log_spend", F.log1p("actual_spend")
    )
    estimates = fit_linear_model(train_buyers, "log_spend", "gaussian").transform(
        _with_churn_probability(examples)
    )
    estimates = estimates.selectExpr(
        "*",
        "(1 - probability) * exp(prediction) AS expected",
        f"recent_orders / (recent_orders + {_SHRINKAGE_PRIOR_ORDERS}) AS trust",
    )
    scale = ratio(
        F.expr("sum((1 - trust) * actual_spend)"), F.expr("sum((1 - trust) * expected)")
    )
    with_scale = attach_global_aggregates(
        estimates,
        estimates.filter(_TRAIN_FILTER).select(F.zeroifnull(scale).alias("scale")),
    )
    prediction_expr = (
        "trust * recent_spend + (1 - trust) * scale * expected AS predicted_spend"
    )
    return with_scale.selectExpr("*", prediction_expr)


def cluster_customers(
    customers: DataFrame, k: int = CLUSTERS, num_runs: int = 3
) -> DataFrame:
    """Cluster known customers with a non-null recency using k-means on standardised log RFM features.

    Keeps the converged run with the lowest training cost. Clusters are numbered from 1 by descending spend.
    """
    features = VectorAssembler(
        inputCols=list(_CLUSTER_FEATURES), outputCol="features"
    ).transform(
        materialize(
            _standardise_rfm(
                filter_known_customers(customers).filter("recency_days IS NOT NULL")
            )
        )
    )
    if features.isEmpty():
        return features.drop("features").withColumn("cluster", F.lit(1))

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails on fewer than k distinct points; the row solver returns fewer clusters.
        return KMeans(
            k=k, seed=seed, maxIter=MAX_KMEANS_ITERATIONS, tol=0.01, solver="row"
        ).fit(features)

    candidates = run_concurrently(features.sparkSession, fit_kmeans, range(num_runs))
    converged = [
        candidate
        for candidate in candidates.values()
        if candidate.summary.numIter < MAX_KMEANS_ITERATIONS
    ]
    if not converged:
        raise JobError(
            f"The clusters did not settle within {MAX_KMEANS_ITERATIONS} steps"
        )
    model = min(converged, key=lambda candidate: candidate.summary.trainingCost)
    centroids = model.clusterCenters()
    ids_by_spend = sorted(
        range(len(centroids)), key=lambda index: -centroids[index][-1]
    )
    cluster = (
        F.array_position(F.lit(ids_by_spend), F.col("prediction"))
        .cast("int")
        .alias("cluster")
    )
    return model.transform(features).select("customer_id", *_CLUSTER_FEATURES, cluster)


def _standardise_rfm(customers: DataFrame) -> DataFrame:
    log_features = customers.select(
        "customer_id",
        *[
            F.log1p(F.greatest(source_col, F.lit(0))).alias(feature)
            for feature, source_col in _CLUSTER_FEATURES.items()
        ],
    )

    def mean_and_stddev(feature: str) -> Column:
        stddev = F.when(F.max(feature) > F.min(feature), F.stddev_pop(feature))
        return F.struct(F.avg(feature).alias("mean"), stddev.alias("spread")).alias(
            f"{feature}_of_all"
        )

    z_scores = [
        f"coalesce(({feature} - {feature}_of_all.mean) / {feature}_of_all.spread, 0) AS {feature}"
        for feature in _CLUSTER_FEATURES
    ]
    return attach_global_aggregates(
        log_features, log_features.agg(*map(mean_and_stddev, _CLUSTER_FEATURES))
    ).selectExpr("customer_id", *z_scores)

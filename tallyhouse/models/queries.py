"""Queries that train and apply each model using the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    anomalies,
    categories,
    customers,
    forecast,
    recommendations,
    survival,
)
from tallyhouse.operators.frames import cast_decimals_to_double
from tallyhouse.retail.inputs import read_clean_lines, read_customers, stage_clean_lines
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.tables import read_table

_PURCHASE_COLUMNS = ("invoice_no", "customer_id", "invoice_ts", "quantity")


def _stage_lines_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_clean_lines(spark, data_dir, *_PURCHASE_COLUMNS, "line_total")


def survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a survival model, then score all passengers, including unlabelled ones."""
    manifest = survival.assign_train_test_split(
        read_table(spark, data_dir, "passenger_manifest")
    )
    model = survival.fit_survival_model(manifest.filter("role = 'train'"))
    model.save(make_scratch_path(spark, "survival_model"))
    return survival.score_passengers(model, manifest, "role")


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 90-day churn probability and actual outcome."""
    return customers.predict_churn(
        customers.build_customer_examples(_stage_lines_with_totals(spark, data_dir))
    )


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend over 90 days."""
    return cast_decimals_to_double(
        customers.predict_spend(
            customers.build_customer_examples(_stage_lines_with_totals(spark, data_dir))
        )
    )


def customer_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability and spend for the next 90 days, to prioritise retention efforts."""
    return customers.predict_customer_outlook(_stage_lines_with_totals(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four k-means clusters, as an alternative to the fixed-threshold value segments."""
    return customers.cluster_customers(read_customers(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each customer has not bought, holding out the last 90 days for evaluation."""
    lines = stage_clean_lines(spark, data_dir, *_PURCHASE_COLUMNS, "stock_code")
    return recommendations.recommend(
        customers.get_purchases_with_age(lines).filter("age >= 0")
    )


def country_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last four weeks, returning actual and forecast daily revenue per country."""
    return cast_decimals_to_double(
        forecast.backtest(
            forecast.daily_country_revenue(read_clean_lines(spark, data_dir))
        )
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a named category to every product code, so that sales can be reported by category."""
    lines = stage_clean_lines(
        spark,
        data_dir,
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
    )
    return categories.product_categories(lines)


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason for every invoice, to help the accounts team prioritise reviews."""
    columns = (
        "invoice_no",
        "stock_code",
        "customer_id",
        "quantity",
        "unit_price",
        "is_return",
        "line_total",
    )
    return cast_decimals_to_double(
        anomalies.score_invoices(stage_clean_lines(spark, data_dir, *columns))
    )

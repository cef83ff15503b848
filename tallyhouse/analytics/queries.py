"""Query entry points that run each analysis from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import baskets, customers, products, returns, sales
from tallyhouse.operators.frames import cast_decimals_to_double
from tallyhouse.quality.audits import median_prices
from tallyhouse.retail import marts
from tallyhouse.retail.inputs import (
    read_clean_lines,
    read_customers,
    read_lines_with_duplicates,
    read_priced_lines,
    stage_clean_lines,
)
from tallyhouse.sources.layers import overwrite_layer
from tallyhouse.sources.scratch import materialize_result, make_scratch_path


def rfm_score_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin edges that explain how RFM scores were assigned."""
    return customers.compute_score_edges(read_customers(spark, data_dir))


def country_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores within each home country, so small markets are not compared with the largest."""
    dim_customer = marts.dim_customer(read_lines_with_duplicates(spark, data_dir))
    return customers.score_within_country(read_customers(spark, data_dir), dim_customer)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate bin edges to avoid ranking all customers."""
    return cast_decimals_to_double(
        customers.approximate_scores(read_customers(spark, data_dir))
    )


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between value segments."""
    return customers.compute_segment_migration(read_clean_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return cast_decimals_to_double(
        customers.cohort_retention(read_clean_lines(spark, data_dir))
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean lines to one row per invoice."""
    return cast_decimals_to_double(
        sales.invoice_totals(read_clean_lines(spark, data_dir))
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and country, including subtotals because distinct counts are not additive."""
    return cast_decimals_to_double(sales.sales_cube(read_clean_lines(spark, data_dir)))


def rolling_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, 7-day and cumulative revenue and 28-day active customers for every calendar day."""
    return cast_decimals_to_double(
        sales.rolling_daily_metrics(read_clean_lines(spark, data_dir))
    )


def price_effect_by_home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue attributable to price changes per home country and month."""
    lines_with_duplicates = read_lines_with_duplicates(spark, data_dir)
    effect = sales.price_effect(
        read_clean_lines(spark, data_dir),
        marts.dim_customer(lines_with_duplicates),
        marts.dim_product(lines_with_duplicates),
    )
    return cast_decimals_to_double(effect)


def line_value_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quantile and equal-width histograms of sale line values."""
    return cast_decimals_to_double(
        sales.line_value_bins(read_clean_lines(spark, data_dir))
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of sale line value per country in a single pass."""
    return sales.approximate_line_quantiles(read_clean_lines(spark, data_dir))


def approx_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches and estimate orders and customers per period without rescanning the lines."""
    sketches = sales.daily_sketches(read_clean_lines(spark, data_dir))
    return sales.estimate_period_counts(
        overwrite_layer(sketches, make_scratch_path(spark, "daily_sketches"))
    )


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue for each country and month."""
    return cast_decimals_to_double(
        products.top_products_by_country_month(read_clean_lines(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (first 80% of revenue), B (next 15%) or C (the rest)."""
    return cast_decimals_to_double(
        products.assign_abc_classes(
            marts.product_performance(read_clean_lines(spark, data_dir))
        )
    )


def product_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's median price and price tier, using the same binning rule as the RFM scores."""
    return cast_decimals_to_double(
        products.assign_price_tiers(median_prices(read_clean_lines(spark, data_dir)))
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes that identify the same product over time into families, with their combined revenue."""
    return cast_decimals_to_double(
        products.find_product_families(read_clean_lines(spark, data_dir))
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur on at least ten invoices, with their confidence and lift."""
    return baskets.find_basket_pairs(read_priced_lines(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return materialize_result(
        lambda: baskets.compute_copurchase_pagerank(basket_pairs(spark, data_dir))
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return materialize_result(baskets.bundles, read_priced_lines(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate by value."""
    return cast_decimals_to_double(
        returns.product_return_rates(read_clean_lines(spark, data_dir))
    )


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to its most likely original purchase and compute the days between them."""
    matched = returns.match_returns(
        read_clean_lines(spark, data_dir), read_lines_with_duplicates(spark, data_dir)
    )
    return cast_decimals_to_double(matched)


def returns_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute returned units to the month of the original sale rather than the month of the return."""
    lines = stage_clean_lines(
        spark, data_dir, *returns.CUSTOMER_PRODUCT_KEY, "invoice_ts", "quantity"
    )
    return returns.returns_by_sale_month(lines)

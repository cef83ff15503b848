"""Forecast daily revenue per country as the country's share times the expected total daily sales.

The full history is used, with exponentially decaying weights. Weekly seasonality and the current level are
pooled across countries, so even a country with a single invoice line gets a forecast.

Amounts far above a country's typical daily revenue are damped logarithmically, so that a bulk order or its
cancellation cannot dominate the seasonality, level or share. A uniform bias correction compensates for the
long-run revenue that damping removes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_of, weekday_number
from tallyhouse.functions.numbers import ratio, total
from tallyhouse.operators.joins import attach_global_aggregates
from tallyhouse.sources.scratch import materialize

HORIZON_DAYS = 28

# Decay half-lives in days for weekly seasonality, country share and sales level.
SEASONALITY_HALF_LIFE = 364
SHARE_HALF_LIFE = 182
LEVEL_HALF_LIFE = 14

# Damping has little effect on amounts up to about this multiple of a country's typical amount.
DAMPING_THRESHOLD_MULTIPLE = 3
# Prior weight, in days, that shrinks a small country's mean towards the typical amount across all countries.
_POOLED_DAYS = 1
# Cap the bias correction so that it cannot reintroduce the effect of a single extreme outlier.
_MAX_BIAS_CORRECTION = 1.5


def daily_country_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate net revenue by country and sale_date, and materialize the result."""
    valid_lines = lines.filter("invoice_ts IS NOT NULL AND country IS NOT NULL")
    by_country_day = valid_lines.groupBy(
        "country", date_of("invoice_ts").alias("sale_date")
    )
    return materialize(by_country_day.agg(total("line_total").alias("revenue")))


def backtest(daily_revenue: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last `horizon_days` from earlier data, returning country, sale_date, actual and forecast."""
    with_actuals = forecast(
        daily_revenue, horizon_days, held_out_days=horizon_days
    ).join(daily_revenue, ["country", "sale_date"], "left")
    return with_actuals.select(
        "country", "sale_date", F.zeroifnull("revenue").alias("actual"), "forecast"
    )


def forecast(
    daily_revenue: DataFrame, horizon_days: int = HORIZON_DAYS, held_out_days: int = 0
) -> DataFrame:
    """Forecast daily revenue per country for `horizon_days` after a cutoff `held_out_days` before the last date."""
    cutoff = daily_revenue.select(
        F.date_sub(F.max("sale_date"), held_out_days).alias("last_day")
    )
    history = materialize(
        _dampen_outliers(
            attach_global_aggregates(daily_revenue, cutoff).filter(
                "sale_date <= last_day"
            )
        )
    )
    forecast_days = _estimate_country_shares(history).selectExpr(
        "*", f"explode(sequence(last_day + 1, last_day + {horizon_days})) AS sale_date"
    )
    expected_sales = forecast_days.withColumn(
        "weekday", weekday_number("sale_date")
    ).join(_forecast_weekday_sales(history), "weekday", "left")
    return expected_sales.selectExpr(
        "country", "sale_date", "coalesce(share * trade, 0) AS forecast"
    )


def _decay_weight(half_life: int) -> Column:
    return F.pow(0.5, F.datediff("last_day", "sale_date") / half_life)


def _dampen_outliers(history: DataFrame) -> DataFrame:
    """Add each country's geometric mean as `typical` and the damped `amount`. Expects one row per country and day."""
    geometric_mean = F.exp(
        F.avg(F.log1p(F.abs("revenue"))).over(Window.partitionBy("country"))
    )
    scale = DAMPING_THRESHOLD_MULTIPLE * F.col("typical")
    return history.withColumn("typical", geometric_mean).withColumn(
        "amount", scale * F.asinh(F.col("revenue") / scale)
    )


def _forecast_weekday_sales(history: DataFrame) -> DataFrame:
    """Forecast sales (`trade`) per weekday as its baseline times the current level. Days without sales count as 0."""
    calendar = history.groupBy("last_day").agg(F.min("sale_date").alias("first_day"))
    calendar = calendar.selectExpr(
        "last_day", "explode(sequence(first_day, last_day)) AS sale_date"
    )
    daily_sales = calendar.unionByName(history, allowMissingColumns=True).groupBy(
        "last_day", "sale_date"
    )
    daily_sales = daily_sales.agg(
        total("amount").alias("trade"), total("revenue").alias("undamped")
    )
    sales = F.col("trade")
    seasonal_weight = _decay_weight(SEASONALITY_HALF_LIFE)
    level_weight = _decay_weight(LEVEL_HALF_LIFE)
    weekday_stats = daily_sales.groupBy(
        weekday_number("sale_date").alias("weekday")
    ).agg(
        F.greatest(
            ratio(F.sum(seasonal_weight * sales), F.sum(seasonal_weight)), F.lit(0.0)
        ).alias("usual"),
        F.sum(level_weight * sales).alias("lately"),
        F.sum(level_weight).alias("weight"),
        F.sum(seasonal_weight * sales).alias("damped"),
        F.sum(seasonal_weight * F.col("undamped")).alias("undamped"),
    )
    week_window = Window.partitionBy()
    level = ratio(
        F.sum("lately").over(week_window),
        F.sum(F.col("usual") * F.col("weight")).over(week_window),
    )
    bias_correction = F.greatest(
        ratio(F.sum("undamped").over(week_window), F.sum("damped").over(week_window)),
        F.lit(1.0),
    )
    level = F.greatest(level, F.lit(0.0)) * F.least(
        bias_correction, F.lit(_MAX_BIAS_CORRECTION)
    )
    return weekday_stats.select("weekday", (F.col("usual") * level).alias("trade"))


def _estimate_country_shares(history: DataFrame) -> DataFrame:
    """Estimate each country's `share` from its number of sales days times its mean amount, both decay-weighted."""
    weight = _decay_weight(SHARE_HALF_LIFE)
    country_stats = history.groupBy("country", "last_day").agg(
        F.sum(weight).alias("days"),
        F.sum(weight * F.col("amount")).alias("amount"),
        F.max("typical").alias("typical"),
    )
    with_prior = attach_global_aggregates(
        country_stats, country_stats.selectExpr("exp(avg(ln(typical))) AS pooled")
    )
    smoothed_mean = (
        f"(greatest(amount, 0) + {_POOLED_DAYS} * pooled) / (days + {_POOLED_DAYS})"
    )
    volumes = materialize(
        with_prior.selectExpr(
            "country", "last_day", f"days * {smoothed_mean} AS volume"
        )
    )
    with_total = attach_global_aggregates(
        volumes, volumes.selectExpr("sum(volume) AS all_volume")
    )
    return with_total.select(
        "country", "last_day", ratio("volume", "all_volume").alias("share")
    )

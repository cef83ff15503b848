"""Model tests covering holdout accuracy, data leakage and recovery of known patterns in synthetic data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallyhouse.models import (
    anomalies,
    categories,
    customers,
    forecast,
    recommendations,
    survival,
)
from tallyhouse.retail.inputs import read_clean_lines
from tallyhouse.retail.silver import clean_lines_with_duplicates
from tallyhouse.retail.sql import CUSTOMER_RFM, with_lines_cte
from tallyhouse.schemas import INVOICE_LINES_SCHEMA, PASSENGER_MANIFEST_SCHEMA
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    make_df,
    parametrize_queries,
    collect_rows,
    count_shuffled_rows,
    run_sql,
)

PURCHASES = with_lines_cte(
    """SELECT *, invoice_ts > (SELECT max(invoice_ts) FROM lines) - INTERVAL 90 DAY AS is_future
       FROM lines WHERE quantity > 0 AND invoice_ts IS NOT NULL AND customer_id <> 0"""
)
OUTCOMES = f"""
    SELECT customer_id, if(customer_id % 5 = 0, 'test', 'train') AS role, NOT bool_or(is_future) AS churned,
           coalesce(sum(line_total) FILTER (is_future), 0)::DOUBLE AS actual_spend
    FROM ({PURCHASES}) GROUP BY 1 HAVING NOT bool_and(is_future)"""
COUNTRY_DAYS = with_lines_cte(
    """SELECT country, invoice_ts::DATE AS sale_date, coalesce(sum(line_total), 0) AS revenue
       FROM lines WHERE invoice_ts IS NOT NULL AND country IS NOT NULL GROUP BY ALL""",
    "revenue",
)
SAMPLE_DATASETS = ["sf0.01"]


def compute_relative_log_loss(predictions, label_col: str) -> float:
    """Return the test log loss relative to a baseline that always predicts the training base rate."""
    test = predictions[predictions.role == "test"]

    def log_loss(probability) -> float:
        return -np.mean(np.log(np.where(test[label_col], probability, 1 - probability)))

    return log_loss(test.probability) / log_loss(
        predictions[predictions.role == "train"][label_col].mean()
    )


def make_sales_df(spark, rows):
    """Build cleaned invoice lines from (invoice_no, stock_code, description, quantity, price, customer_id) tuples."""
    lines = [
        (str(invoice_no), *item_fields, "1/5/2023 9:00", price, customer_id, "Peru")
        for invoice_no, *item_fields, price, customer_id in rows
    ]
    return clean_lines_with_duplicates(make_df(spark, lines, INVOICE_LINES_SCHEMA))


@parametrize_queries("survival_model")
def test_every_passenger_is_scored_from_features_only(result):
    predictions = result.table().merge(
        result.sql("FROM passenger_manifest"), how="outer", validate="1:1"
    )
    assert predictions.probability.between(0, 1, inclusive="neither").all()
    assert (predictions.role == "unlabelled").equals(~predictions.survived.isin([0, 1]))
    feature_cols = ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
    assert (
        predictions.groupby(feature_cols, dropna=False).probability.nunique().max() == 1
    )


@parametrize_queries("survival_model", on=SAMPLE_DATASETS)
def test_survival_beats_the_base_rate(result):
    assert (
        compute_relative_log_loss(
            result.table().merge(result.sql("FROM passenger_manifest")), "survived"
        )
        < 0.9
    )


@parametrize_queries("survival_model", on=["odd"])
def test_saved_survival_model_has_no_holdout_leakage(spark, result, tmp_path):
    manifest = survival.assign_train_test_split(
        read_table(spark, result.data_dir, "passenger_manifest")
    )
    train_df = make_df(
        spark,
        collect_rows(manifest.where("role = 'train'").drop("role")),
        PASSENGER_MANIFEST_SCHEMA,
    )
    survival.fit_survival_model(train_df).save(str(tmp_path / "model"))
    invalid_passenger = (
        -99,
        None,
        9,
        None,
        "other",
        float("inf"),
        -4,
        None,
        None,
        -1.0,
        None,
        "X",
    )
    scoring_df = (
        manifest.drop("role")
        .union(make_df(spark, [invalid_passenger], PASSENGER_MANIFEST_SCHEMA))
        .drop("survived")
    )
    scores = dict(
        collect_rows(
            survival.score_passengers(
                PipelineModel.load(str(tmp_path / "model")), scoring_df
            )
        )
    )
    assert 0 < scores.pop(-99) < 1
    assert scores == pytest.approx(
        {passenger_id: probability for passenger_id, _, probability in result.rows}
    )


@parametrize_queries("customer_churn_model", "customer_spend_forecast")
def test_customer_labels_match_sql_and_predictions_are_in_range(result):
    columns = ", ".join(name for name, _ in result.columns[:3])
    assert_rows_equal(
        [row[:3] for row in result.rows],
        run_sql(f"SELECT {columns} FROM ({OUTCOMES})", result.data_dir)[1],
    )
    upper_bound = 1 if result.name == "customer_churn_model" else float("inf")
    assert all(0 < prediction < upper_bound for *_, prediction in result.rows)


@parametrize_queries("customer_churn_model", on=SAMPLE_DATASETS)
def test_churn_beats_the_base_rate(result):
    assert compute_relative_log_loss(result.table(), "churned") < 0.9


@parametrize_queries("customer_spend_forecast", on=SAMPLE_DATASETS)
def test_predicted_spend_tracks_actual_rank_and_total(result):
    test = result.table().query("role == 'test'")
    assert test.predicted_spend.rank().corr(test.actual_spend.rank()) > 0.4
    assert 0.5 < test.predicted_spend.sum() / test.actual_spend.sum() < 2


@parametrize_queries("customer_spend_forecast", on=["odd"])
def test_future_holdout_spend_does_not_leak_into_predictions(spark, result):
    is_holdout_future = F.expr("customer_id % 5 = 0 AND invoice_ts >= '2023-09-01'")
    inflated_total = F.col("line_total") * F.when(is_holdout_future, 50).otherwise(1)
    lines = read_clean_lines(spark, result.data_dir).withColumn(
        "line_total", inflated_total
    )
    predictions = collect_rows(
        customers.predict_spend(customers.build_customer_examples(lines))
    )
    assert sum(row[2] for row in predictions) > sum(row[2] for row in result.rows)
    assert {row[0]: row[3] for row in predictions} == pytest.approx(
        {row[0]: row[3] for row in result.rows}
    )


@parametrize_queries("customer_churn_model", on=SAMPLE_DATASETS)
def test_customer_outlook_predicts_outcomes_after_cutoff(spark, result):
    cutoff = result.sql(PURCHASES).query("not is_future").invoice_ts.max()
    history = materialize(
        read_clean_lines(spark, result.data_dir).where(f"invoice_ts <= '{cutoff}'")
    )
    predictions = (
        customers.predict_customer_outlook(history)
        .toPandas()
        .merge(result.sql(OUTCOMES), how="outer", validate="1:1")
    )
    assert predictions.notna().all(axis=None)
    assert (
        compute_relative_log_loss(
            predictions.assign(probability=predictions.churn_probability), "churned"
        )
        < 0.9
    )
    assert (
        predictions.predicted_spend.rank().corr(predictions.actual_spend.rank()) > 0.4
    )


def test_reused_invoice_number_does_not_inflate_recent_spend(spark):
    prices_by_date = {"1/5/2022 9:00": 100, "8/5/2023 9:00": 2, "12/5/2023 9:00": 7}
    raw = make_df(
        spark,
        [("1", "A", "mug", 1, *sale, 1, "Peru") for sale in prices_by_date.items()],
        INVOICE_LINES_SCHEMA,
    )
    examples = customers.build_customer_examples(clean_lines_with_duplicates(raw))
    assert_rows_equal(
        examples.select("orders", "spend", "recent_spend", "actual_spend"),
        [(2, 102, 2, 7)],
    )


@parametrize_queries("customer_clusters")
def test_clusters_are_compact_and_converged(result):
    rfm = (
        result.sql(CUSTOMER_RFM)
        .query("customer_id != 0")
        .set_index("customer_id")
        .sort_index()
    )
    log_rfm = np.log1p(
        rfm[["recency_days", "frequency", "monetary"]].dropna().clip(lower=0)
    )
    assignments = result.table().set_index("customer_id").sort_index()
    points = assignments.drop(columns="cluster")
    assert points.to_numpy() == pytest.approx(
        ((log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)).to_numpy()
    )

    centroids = points.groupby(assignments.cluster).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        squared_distances[np.arange(len(assignments)), assignments.cluster - 1].sum()
        <= 0.45 * (points**2).sum().sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) + 1 == assignments.cluster) >= 0.95


@parametrize_queries("product_recommendations")
def test_recommendations_are_unpurchased_complete_and_ranked(result):
    history = result.sql(PURCHASES).dropna(subset=["stock_code"]).query("not is_future")
    past_items = history.groupby("customer_id").stock_code.agg(set)
    recs_by_customer = result.table().sort_values("position").groupby("customer_id")
    assert set(recs_by_customer.groups) == set(past_items.index)
    catalogue = set(history.stock_code)
    for customer_id, recs in recs_by_customer:
        candidates = catalogue - past_items[customer_id]
        assert list(recs.position) == list(range(1, min(10, len(candidates)) + 1))
        assert recs.stock_code.is_unique and set(recs.stock_code) <= candidates
        assert recs.score.is_monotonic_decreasing


@parametrize_queries("product_recommendations", on=SAMPLE_DATASETS)
def test_recommendations_beat_the_popularity_baseline(result):
    purchases = result.sql(PURCHASES).dropna(subset=["stock_code"])
    history = purchases[~purchases.is_future]
    future = purchases[purchases.is_future]
    past_items, future_items = (
        split.groupby("customer_id").stock_code.agg(set) for split in (history, future)
    )
    popular_items = (
        history.groupby("stock_code")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_recs = {
        customer_id: [code for code in popular_items if code not in codes][:10]
        for customer_id, codes in past_items.items()
    }

    def count_hits(recs) -> int:
        return sum(
            not future_items.get(customer_id, set()).isdisjoint(codes)
            for customer_id, codes in recs.items()
        )

    assert count_hits(
        result.table().groupby("customer_id").stock_code.agg(list)
    ) > count_hits(baseline_recs)


@parametrize_queries("country_revenue_forecast")
def test_every_known_country_is_forecast_for_every_test_day(result):
    revenue = {
        (country, day): amount
        for country, day, amount in run_sql(COUNTRY_DAYS, result.data_dir)[1]
    }
    test_days = [
        max(day for _, day in revenue) - timedelta(offset) for offset in range(28)
    ]
    countries = {country for country, day in revenue if day < min(test_days)}
    expected = [
        (country, day, revenue.get((country, day), 0))
        for country in countries
        for day in test_days
    ]
    assert_rows_equal([row[:3] for row in result.rows], expected)
    assert np.isfinite(result.table().forecast).all()


@parametrize_queries("country_revenue_forecast", on=SAMPLE_DATASETS)
def test_forecast_beats_the_trailing_mean(result):
    predictions = result.table()
    daily = result.sql(COUNTRY_DAYS)
    test_start = predictions.sale_date.min()
    recent = daily[
        (daily.sale_date < test_start) & (daily.sale_date >= test_start - timedelta(28))
    ]
    baseline = predictions.country.map(
        recent.groupby("country").revenue.sum() / 28
    ).fillna(0)
    assert (predictions.forecast - predictions.actual).abs().sum() < (
        baseline - predictions.actual
    ).abs().sum()


def test_forecast_learns_weekly_seasonality_damps_outliers_and_ignores_test_days(spark):
    weekday_revenue = [100, 120, 110, 130, 90, 0, 40]
    days = [date(2022, 1, 3) + timedelta(offset) for offset in range(560)]

    def run_backtest(test_days_factor: int) -> dict:
        factors = {days[490]: 9} | dict.fromkeys(days[-28:], test_days_factor)
        rows = [
            ("Peru", day, weekday_revenue[day.weekday()] * factors.get(day, 1))
            for day in days
            if weekday_revenue[day.weekday()]
        ]
        rows += [*[("Small", day, 50) for day in days[:-28:29]], ("Lone", days[0], 5)]
        daily = make_df(
            spark, rows, "country string, sale_date date, revenue decimal(38,3)"
        )
        return {
            (country, day): amount
            for country, day, _, amount in collect_rows(forecast.backtest(daily))
        }

    predictions = run_backtest(1)
    assert predictions == pytest.approx(run_backtest(9))
    monday, *other_days = [predictions["Peru", day] for day in days[-7:]]
    assert other_days == pytest.approx(weekday_revenue[1:], rel=0.07, abs=2)
    # The single 9x Monday outlier still contributes, but without damping it would raise Monday forecasts by about 14%.
    assert (
        1
        < (monday / weekday_revenue[0]) / (sum(other_days) / sum(weekday_revenue[1:]))
        < 1.1
    )
    assert sum(predictions["Small", day] for day in days[-28:]) == pytest.approx(
        50, rel=0.15
    )
    assert 0 < sum(predictions["Lone", day] for day in days[-28:]) < 5


def test_single_rare_purchase_influences_recommendations(spark):
    baskets = [
        (i, i, f"{item} {i % 30}") for i in range(100, 190) for item in ("MUG", "TRAY")
    ]
    baskets += [
        (50, 50, "RARE PEN"),
        (50, 50, "RARE INK"),
        (51, 51, "RARE PEN"),
        (52, 52, "MUG 7"),
    ]
    history = make_df(
        spark, baskets, "customer_id long, invoice_no long, stock_code string"
    ).withColumn("age", F.lit(0))
    top_recs = dict(
        collect_rows(
            recommendations.recommend(history, k=1), "customer_id", "stock_code"
        )
    )
    assert (top_recs[51], top_recs[52]) == ("RARE INK", "TRAY 7")


def test_categories_recover_synthetic_product_groups(spark):
    rng = Random(13)
    themes = ["GARDEN", "KITCHEN", "NURSERY"]
    colours = ["RED", "BLUE", "GREEN", "PLAIN", None]
    rows = [
        (invoice_no, f"{theme}-{colour}", colour and f"{colour} {theme} GIFT", 1, 2, 1)
        for invoice_no, theme in enumerate(rng.choices(themes, k=150))
        for colour in rng.sample(colours, 3)
    ]
    actual = categories.product_categories(
        make_sales_df(spark, [*rows, (999, "LONE", "ODD THING", 1, 2, 1)])
    )
    expected = [
        (f"{theme}-{colour}", theme, "name" if colour else "baskets", 5)
        for theme in themes
        for colour in colours
    ]
    assert_rows_equal(
        actual.drop("description"),
        [*expected, ("LONE", categories.UNCATEGORISED, "none", 1)],
    )


@parametrize_queries("product_categories", on=SAMPLE_DATASETS)
def test_categories_cover_the_catalogue_and_group_co_purchased_products(result):
    assignments = result.table()
    purchases = result.sql(PURCHASES)
    assert assignments.stock_code.is_unique and set(assignments.stock_code) >= set(
        purchases.stock_code.dropna()
    )
    assert (assignments.evidence != "none").mean() > 0.8
    categorised = (
        purchases[["invoice_no", "stock_code"]]
        .drop_duplicates()
        .merge(assignments[assignments.evidence != "none"])
    )
    permuted = categorised.assign(
        category=np.random.default_rng(0).permutation(categorised.category)
    )
    observed_rate, baseline_rate = (
        df.duplicated(["invoice_no", "category"]).mean()
        for df in (categorised, permuted)
    )
    assert observed_rate > 1.5 * baseline_rate


def test_invoices_are_scored_against_per_customer_baselines(spark):
    rng = Random(14)

    def make_invoice(
        invoice_no, customer_id, num_lines=3, units=2, price=5, product="MUG"
    ):
        return [
            (
                invoice_no,
                f"{product}{n}",
                product,
                units + rng.randint(0, 1),
                price,
                customer_id,
            )
            for n in range(num_lines)
        ]

    normal = [make_invoice(invoice_no, 1) for invoice_no in range(300)]
    normal += [make_invoice(invoice_no, 2, units=900) for invoice_no in range(300, 320)]
    anomalous = {
        "bulk": make_invoice("bulk", 1, num_lines=2, units=900),
        "value": make_invoice("value", 1, price=1800, product="SOFA"),
        "size": make_invoice("size", 1, num_lines=40),
        "price": make_invoice("price", 1, price=0.5),
        "returns": make_invoice("returns", 1, units=-3),
    }
    lines = make_sales_df(
        spark, [row for rows in [*normal, *anomalous.values()] for row in rows]
    )
    ranked = collect_rows(
        anomalies.score_invoices(lines).orderBy(F.desc("score")), "invoice_no", "reason"
    )
    assert_rows_equal(
        ranked[: len(anomalous)], [(reason, reason) for reason in anomalous]
    )
    assert {reason for _, reason in ranked[len(anomalous) :]} == {None}


@parametrize_queries("invoice_anomaly_scores")
def test_every_invoice_gets_a_finite_score(result):
    invoices_sql = with_lines_cte(
        "SELECT DISTINCT invoice_no FROM lines WHERE invoice_no IS NOT NULL"
    )
    assert_rows_equal(
        [row[:1] for row in result.rows], run_sql(invoices_sql, result.data_dir)[1]
    )
    assert np.isfinite(result.table().score).all()


def test_words_are_counted_per_basket_without_being_shuffled(screened):
    basket_items = screened.range(400).selectExpr(
        "id DIV 2 AS basket", "id % 4 AS item"
    )
    words = screened.range(4).selectExpr(
        "id AS item", "explode(array('RED', if(id < 2, 'MUG', 'MAT'))) AS word"
    )
    cohesion = categories.compute_word_cohesion(words, basket_items)
    assert_rows_equal(
        cohesion, [("RED", 200, 1.0), ("MUG", 100, 2.0), ("MAT", 100, 2.0)]
    )
    assert count_shuffled_rows(cohesion, "word") < 20

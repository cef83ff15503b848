"""Test that approximate results are within tolerance of the exact results."""

from tallyhouse.retail import sql
from tallyhouse.retail.rfm import SCORES
from tests.support import assert_rows_equal, parametrize_queries, run_sql


def assert_within_tolerance(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


@parametrize_queries("approx_period_counts")
def test_period_counts(result):
    periods = {
        "day": "invoice_ts::DATE::VARCHAR",
        "month": sql.YEAR_MONTH,
        "total": "'ALL'",
    }
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {period}, count(*), count(DISTINCT invoice_no), count(DISTINCT customer_id)
            FROM lines WHERE invoice_ts IS NOT NULL GROUP BY 2"""
        for grain, period in periods.items()
    )
    _, exact_rows = run_sql(sql.with_lines_cte(counts_sql), result.data_dir)
    for actual, exact in zip(sorted(result.rows), sorted(exact_rows), strict=True):
        assert actual[:3] == exact[:3]
        assert_within_tolerance(actual[3], exact[3])
        assert_within_tolerance(actual[4], exact[4])


@parametrize_queries("approx_line_quantiles")
def test_line_quantiles(result):
    sales_df = (
        result.sql(sql.SILVER_CLEAN)
        .query("not is_return")
        .dropna(subset=["country", "line_total"])
    )
    actual_df = result.table().sort_values("percentile")
    assert set(actual_df.country) == set(sales_df.country)
    for country, values in sales_df.groupby("country").line_total:
        country_df = actual_df[actual_df.country == country]
        assert (
            list(country_df.percentile) == [25, 50, 75, 99]
            and country_df.estimate.is_monotonic_increasing
        )
        for row in country_df.itertuples():
            assert row.line_count == len(values)
            assert (values < row.estimate).sum() <= (
                row.percentile / 100 + 0.005
            ) * len(values) + 1
            assert (values <= row.estimate).sum() >= (
                row.percentile / 100 - 0.005
            ) * len(values) - 1


@parametrize_queries("approx_rfm_scores")
def test_rfm_scores(result):
    _, exact = run_sql(
        f"SELECT customer_id, {', '.join(SCORES)} FROM ({sql.CUSTOMER_RFM})",
        result.data_dir,
    )
    assert_rows_equal([row[:4] for row in result.rows], exact)
    actual_df = result.table().assign(r_score=lambda df: 6 - df.r_score)
    for measure, score in SCORES.items():
        assert actual_df[score].isna().equals(actual_df[measure].isna())
        sorted_df = actual_df.dropna(subset=[measure]).sort_values(measure)
        assert (
            sorted_df[score].is_monotonic_increasing
            and sorted_df.groupby(measure)[score].nunique().max() == 1
        )
        for quintile in range(1, 5):
            lower_values = sorted_df[measure][sorted_df[score] <= quintile]
            assert len(lower_values) >= (quintile / 5 - 0.01) * len(sorted_df) - 1
            assert (lower_values < lower_values.max()).sum() <= (
                quintile / 5 + 0.01
            ) * len(sorted_df) + 1

"""Tests that compare analytics queries on nine synthetic invoice lines with hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.registry import QUERIES
from tallyhouse.retail.silver import DEFAULT_DESCRIPTION
from tallyhouse.schemas import INVOICE_LINES_SCHEMA
from tests.support import make_arrow_table, assert_rows_equal, collect_rows

JAN_30, JAN_31, FEB_02, FEB_06 = (
    datetime(2023, *month_day, 9) for month_day in [(1, 30), (1, 31), (2, 2), (2, 6)]
)
LINES = [
    ("1", "A", "mug", 10, "1/30/2023 9:00", 2, 1, "Peru"),
    ("1", "B", "tray", 4, "1/30/2023 9:00", 10, 1, "Peru"),
    ("2", "A", "mug", 5, "1/31/2023 9:00", 2, 2, "Peru"),
    ("3", "A", "cup", 10, "2/2/2023 9:00", 3, 1, "Chile"),
    ("3", "B", "tray", -1, "2/2/2023 9:00", 10, 1, "Chile"),
    ("4", "A", None, 1, "2/6/2023 9:00", 2, None, "Chile"),
    ("4", "A", "mug", 9, "2/6/2023 9:00", 12, 3, "Chile"),
    # A duplicate with a different timestamp format and a line with an invalid price. Both are excluded.
    ("2", "A", "mug", 5, "01/31/2023 09:00", 2, 2, "Peru"),
    ("5", "B", "tray", 1, "2/6/2023 9:00", -1, 3, "Chile"),
]
# Line totals: 20, 40, 10, 30, -10, 2, 108. Customers 0 to 3 have recency 0, 4, 6, 0, frequency 1, 2, 1, 1 and spend
# 2, 80, 10, 108.
EXPECTED = {
    "cohort_retention": [
        ("2023-01", 0, 2, 2, 100, 70),
        ("2023-01", 1, 1, 2, 50, 30),
        ("2023-02", 0, 1, 1, 100, 108),
    ],
    "invoice_totals": [
        ("1", JAN_30, 1, 2, 2, 14, 60, "sale"),
        ("2", JAN_31, 2, 1, 1, 5, 10, "sale"),
        ("3", FEB_02, 1, 2, 2, 9, 20, "mixed"),
        ("4", FEB_06, 3, 2, 1, 10, 110, "sale"),
    ],
    "sales_cube": [
        ("month_country", "2023-01", "Peru", 2, 70, 2),
        ("month_country", "2023-02", "Chile", 2, 130, 3),
        ("month", "2023-01", "ALL", 2, 70, 2),
        ("month", "2023-02", "ALL", 2, 130, 3),
        ("country", "ALL", "Peru", 2, 70, 2),
        ("country", "ALL", "Chile", 2, 130, 3),
        ("total", "ALL", "ALL", 4, 200, 4),
    ],
    "rolling_daily_metrics": [
        (date(2023, 1, 30), 60, 60, 60, 1),
        (date(2023, 1, 31), 10, 70, 70, 2),
        (date(2023, 2, 1), 0, 70, 70, 2),
        (date(2023, 2, 2), 20, 90, 90, 2),
        *[(date(2023, 2, day), 0, 90, 90, 2) for day in (3, 4, 5)],
        (date(2023, 2, 6), 110, 140, 200, 4),
    ],
    "price_effect_by_home_country": [
        ("Peru", "2023-01", 3, 70, 70, 0),
        ("Peru", "2023-02", 1, 30, 20, 10),
        ("Chile", "2023-02", 1, 108, 18, 90),
    ],
    "product_abc_classes": [
        ("A", "MUG", 1, 138, 69, "A"),
        ("A", "CUP", 2, 30, 84, "A"),
        ("B", "TRAY", 3, 30, 99, "B"),
        ("A", DEFAULT_DESCRIPTION, 4, 2, 100, "C"),
    ],
    "line_value_bins": [
        ("quantile", 1, 2, 10, 2, 12),
        ("quantile", 2, 10, 20, 1, 20),
        ("quantile", 3, 20, 30, 1, 30),
        ("quantile", 4, 30, 40, 1, 40),
        ("quantile", 5, 40, 108, 1, 108),
        ("equal_width", 1, 2, 23.2, 3, 32),
        ("equal_width", 2, 23.2, 44.4, 2, 70),
        ("equal_width", 3, 44.4, 65.6, 0, 0),
        ("equal_width", 4, 65.6, 86.8, 0, 0),
        ("equal_width", 5, 86.8, 108, 1, 108),
    ],
    "key_conflicts": [
        ("product_description", "A", 2, 4, "MUG"),
        ("customer_country", "1", 2, 4, "Chile"),
    ],
    "description_backfill": [("4", "A", FEB_06, 1, "MUG", 3)],
    "price_outliers": [("4", "A", FEB_06, 9, 12, 2)],
    # Recency and frequency fall back to equal-width bins: they have too many ties even with fewer quantile bins.
    "rfm_score_edges": [
        ("recency_days", 1, "equal_width", 0, 1.2, 5, 2),
        ("recency_days", 2, "equal_width", 1.2, 2.4, 4, 0),
        ("recency_days", 3, "equal_width", 2.4, 3.6, 3, 0),
        ("recency_days", 4, "equal_width", 3.6, 4.8, 2, 1),
        ("recency_days", 5, "equal_width", 4.8, 6, 1, 1),
        ("frequency", 1, "equal_width", 1, 1.2, 1, 3),
        ("frequency", 2, "equal_width", 1.2, 1.4, 2, 0),
        ("frequency", 3, "equal_width", 1.4, 1.6, 3, 0),
        ("frequency", 4, "equal_width", 1.6, 1.8, 4, 0),
        ("frequency", 5, "equal_width", 1.8, 2, 5, 1),
        ("monetary", 1, "quantile", 2, 6.8, 1, 1),
        ("monetary", 2, "quantile", 6.8, 24, 2, 1),
        ("monetary", 3, "quantile", 24, 66, 3, 0),
        ("monetary", 4, "quantile", 66, 91.2, 4, 1),
        ("monetary", 5, "quantile", 91.2, 108, 5, 1),
    ],
    "country_rfm_scores": [
        (1, "Peru", 5, 5, 5, 15),
        (2, "Peru", 1, 1, 1, 3),
        (3, "Chile", None, None, None, 0),
    ],
    # Total RFM scores: customers 1 and 2 both score 6 in January; customers 0 to 3 score 7, 11, 4 and 11 in February.
    "rfm_segment_migration": [
        ("2023-01", "none", "Medio", 2),
        ("2023-02", "none", "Alto Valor", 1),
        ("2023-02", "Medio", "VIP", 1),
        ("2023-02", "Medio", "Baixo Valor", 1),
        ("2023-02", "none", "VIP", 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    pq.write_table(
        make_arrow_table(LINES, INVOICE_LINES_SCHEMA),
        data_dir / "invoice_lines.parquet",
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_rows(query(spark, str(data_dir))), QUERIES[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])

"""Test the retail business rules on a worked example, and return matching against a reference FIFO queue."""

from collections import Counter, defaultdict, deque
from datetime import date, datetime
from random import Random

import pytest

from tallyhouse.analytics.returns import returns_by_sale_month
from tallyhouse.errors import EmptyInputError, InvalidDatesError
from tallyhouse.functions.dates import calendar_days
from tallyhouse.quality.audits import retail_funnel
from tallyhouse.retail import gold, marts, reports, rfm, silver
from tallyhouse.retail.inputs import read_clean_lines
from tallyhouse.schemas import INVOICE_LINES_SCHEMA
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)

RUN_AT = datetime(2024, 2, 15, 3)

EXAMPLE_ROWS = [
    ("100", "A", " mug ", 2, "1/3/2021 9:05", 5, 1, "Peru "),
    ("100", "A", " mug ", 2, "01/03/2021 09:05", 5, 1, "Peru "),
    ("100", "A", "MUG", 2, "1/3/2021 9:05", 5, 1, "Peru"),
    ("101", "B", None, 1, "1/3/2021 23:00", 0, None, "Chile"),
    ("C102", "A", "mug", -1, "3/1/2021 1:00", 5, 1, "Peru"),
    ("103", "C", "café", 4, "3/1/2021 0:30", 7.5, 2, "Chile"),
    ("104", "D", "fee", 1, "3/1/2021 0:45", -9, 2, "Chile"),
    ("105", "C", "café", 1, "bad date", 0.001, 2, "Chile"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, EXAMPLE_ROWS, INVOICE_LINES_SCHEMA)


@pytest.fixture(scope="module")
def lines(raw, tmp_path_factory):
    return silver.build_silver(
        raw, str(tmp_path_factory.mktemp("silver")), "example", RUN_AT
    )


def test_deduplicates_after_date_parsing_and_before_text_cleaning(raw, lines):
    mug_row = (
        "100",
        "A",
        "MUG",
        2,
        datetime(2021, 1, 3, 9, 5),
        5,
        1,
        "Peru",
        False,
        10,
    )
    expected = [
        mug_row,
        mug_row,
        (
            "101",
            "B",
            silver.DEFAULT_DESCRIPTION,
            1,
            datetime(2021, 1, 3, 23),
            0,
            0,
            "Chile",
            False,
            0,
        ),
        ("C102", "A", "MUG", -1, datetime(2021, 3, 1, 1), 5, 1, "Peru", True, -5),
        (
            "103",
            "C",
            "CAFÉ",
            4,
            datetime(2021, 3, 1, 0, 30),
            7.5,
            2,
            "Chile",
            False,
            30,
        ),
        ("105", "C", "CAFÉ", 1, None, 0.001, 2, "Chile", False, 0.001),
    ]
    assert_rows_equal(lines, [(*row, RUN_AT, "example", RUN_AT) for row in expected])
    assert_rows_equal(
        retail_funnel(raw), [("raw", 8, 0), ("deduplicated", 7, 1), ("clean", 6, 1)]
    )


def test_recency_supports_elapsed_and_calendar_days(lines):
    activity = rfm.customer_activity(lines)
    assert dict(
        collect_rows(rfm.with_recency(activity), "customer_id", "recency_days")
    ) == {0: 56, 1: 0, 2: 0}
    assert (
        dict(
            collect_rows(
                rfm.with_recency(activity, calendar_days), "customer_id", "recency_days"
            )
        )[0]
        == 57
    )


def test_unknown_customers_can_be_excluded_from_rfm_scores(lines):
    scores = collect_rows(
        rfm.customer_rfm(lines, include_unknown=False),
        "customer_id",
        *rfm.SCORES.values(),
        "rfm_total",
    )
    assert_rows_equal(scores, [(1, None, None, 1, 1), (2, None, None, 5, 5)])


def test_marts_round_half_even_and_reports_round_half_up(spark):
    sale = silver.clean_lines(
        make_df(
            spark,
            [("1", "A", "mug", 1, "1/3/2021 9:05", "1.005", 1, "Peru")],
            INVOICE_LINES_SCHEMA,
        )
    )
    assert_rows_equal(marts.daily_metrics(sale), [(date(2021, 1, 3), 1, 1.005, 1, 1.0)])
    assert_rows_equal(reports.sales_overview(sale), [(1, 1, 1.01, 1.01)])


def test_failed_validation_leaves_silver_unchanged(spark, raw, tmp_path):
    path = str(tmp_path)
    silver.build_silver(
        raw.filter("invoice_no != '105'"), path, "example", RUN_AT, strict=True
    )
    with pytest.raises(InvalidDatesError, match="bad date"):
        silver.build_silver(raw, path, "example", RUN_AT, strict=True)
    with pytest.raises(EmptyInputError):
        silver.build_silver(raw.limit(0), path, "example", RUN_AT)
    assert silver.read_silver(spark, path).count() == 5


def test_empty_result_overwrites_stale_returns_mart(lines, tmp_path):
    assert_rows_equal(
        gold.build_mart(lines, str(tmp_path), "product_returns"),
        [("A", "MUG", -1, -5, 1)],
    )
    assert gold.build_mart(
        lines.filter("NOT is_return"), str(tmp_path), "product_returns"
    ).isEmpty()


def test_cleaning_pushes_down_filter_parses_once_and_shuffles_once(spark, odd_dir):
    plan = get_physical_plan(
        read_clean_lines(spark, odd_dir).filter("invoice_ts IS NOT NULL")
    )
    assert "GreaterThanOrEqual(unit_price,0" in plan
    assert plan.count("regexp_replace") == 1
    assert plan.count("Exchange") == 1


def test_marts_prune_unused_columns(lines):
    assert "description" not in get_physical_plan(marts.daily_metrics(lines))


def test_returned_units_match_fifo_reference(strained):
    rng = Random(11)
    times = [datetime(2023, month, day) for month in range(1, 10) for day in (1, 2)]
    transactions = [
        (rng.choice([1, 1, 2, 3]), rng.choice("AAB"), rng.choice(times), units)
        for units in rng.choices([1, 2, 5, -1, -2, -6], k=250)
    ]
    fifo_queues = defaultdict(deque)
    sold = Counter()
    returned = Counter()
    for customer_id, stock_code, time, units in sorted(
        transactions, key=lambda txn: (txn[2], -txn[3])
    ):
        queue = fifo_queues[customer_id, stock_code]
        if units > 0:
            queue.extend([(stock_code, f"{time:%Y-%m}")] * units)
            sold[queue[-1]] += units
        else:
            returned.update(queue.popleft() for _ in range(min(-units, len(queue))))
    df = make_df(
        strained,
        transactions,
        "customer_id bigint, stock_code string, invoice_ts timestamp_ntz, quantity int",
    )
    assert_rows_equal(
        returns_by_sale_month(df),
        [(*key, units, returned[key]) for key, units in sold.items()],
    )


def test_partial_aggregates_per_product_are_bounded_regardless_of_partition_count(
    screened,
):
    screened.conf.set("spark.sql.shuffle.partitions", "40")
    lines = screened.range(1000).selectExpr(
        "id % 1 AS stock_code",
        "id % 1 AS description",
        "id AS invoice_no",
        "2 AS quantity",
        "3 AS line_total",
    )
    performance = marts.product_performance(lines)
    assert_rows_equal(performance, [(0, 0, 2000, 3000, 1000)])
    assert count_shuffled_rows(performance, "description") <= 1000 + 16

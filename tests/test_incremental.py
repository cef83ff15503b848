"""Incremental loads match a full rebuild regardless of how deliveries are batched, ordered or replayed."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import LoadMismatchError, MissingInputError
from tallyhouse.incremental import sql
from tallyhouse.incremental.dimensions import CountryHistory, ProductDimension
from tallyhouse.incremental.marts import CustomerMart, MonthlyMart
from tallyhouse.incremental.silver import SilverStore
from tallyhouse.plans.delivery_load import DeliveryLoad
from tallyhouse.schemas import INVOICE_DELIVERIES_SCHEMA, INVOICE_LINES_SCHEMA
from tallyhouse.sources import batches, filesystem
from tallyhouse.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    make_df,
    parametrize_queries,
    collect_rows,
    run_sql,
)


def test_interrupted_and_overlapping_batches_match_full_rebuild(
    spark, odd_dir, tmp_path, monkeypatch
):
    deliveries = read_table(spark, odd_dir, "invoice_deliveries")
    load = DeliveryLoad(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        load.merge(1, deliveries)
    load.start(read_table(spark, odd_dir, "invoice_lines"))
    load.merge(1, deliveries.filter(F.col("ingested_at") < "2023-12-10"))

    totals_before = collect_rows(load.control_totals())

    def simulate_failure(*_):
        raise OSError("made to fail")

    monkeypatch.setattr(load.countries, "_with_history", simulate_failure)
    with pytest.raises(OSError):
        load.merge(2, deliveries)
    restarted = DeliveryLoad(spark, str(tmp_path))
    assert collect_rows(restarted.control_totals()) == totals_before
    restarted.resume()
    restarted.merge(2, deliveries)

    targets_by_query = {
        sql.MONTHLY_METRICS_RESTATEMENT: restarted.months,
        sql.CUSTOMER_RFM_INCREMENTAL: restarted.customers,
        sql.DIM_PRODUCT_UPSERT: restarted.products,
        sql.CUSTOMER_COUNTRY_HISTORY: restarted.countries,
    }
    for query, target in targets_by_query.items():
        stored = target.table.read().drop("latest_ingested_at", "latest_record_id")
        assert_rows_equal(
            stored,
            run_sql(f"SELECT {', '.join(stored.columns)} FROM ({query})", odd_dir)[1],
        )


def test_replayed_delivery_does_not_restore_stale_price(spark, tmp_path):
    def make_delivery(day: int, price: int):
        row = (
            day,
            "1",
            "A",
            "mug",
            1,
            None,
            price,
            7,
            "Peru",
            datetime(2024, 2, day),
            "night.csv",
        )
        return make_df(spark, [row], INVOICE_DELIVERIES_SCHEMA)

    products = ProductDimension(spark, str(tmp_path))
    products.start(
        make_df(
            spark, [], "stock_code string, description string, unit_price decimal(18,3)"
        )
    )
    for batch_id, batch in enumerate(
        [
            make_delivery(1, price=2),
            make_delivery(2, price=3),
            make_delivery(1, price=2),
        ],
        start=1,
    ):
        products.merge(batch_id, batch)
    assert_rows_equal(products.with_actions(3), [("A", "MUG", 2, 3, "updated")])


def test_unaffected_months_are_neither_read_nor_restated(spark, tmp_path):
    def make_sales(*dates: str | None, description: str = "mug"):
        return make_df(
            spark,
            [("1", "A", description, 1, date, 2, 7, "Peru") for date in dates],
            INVOICE_LINES_SCHEMA,
        )

    silver = SilverStore(spark, str(tmp_path / "silver"))
    mart = MonthlyMart(spark, str(tmp_path / "months"))
    silver.merge(0, make_sales("1/5/2023 9:00", "2/5/2023 9:00", "3/5/2023 9:00", None))
    mart.catch_up(silver)
    # Corrupt the January partition so that any read of it fails.
    [january_file] = (tmp_path / "silver").glob(
        "segment=*/sale_month=2023-01-01/*.parquet"
    )
    january_file.write_bytes(b"not parquet")

    silver.merge(
        1,
        make_sales("02/05/2023 09:00", "pending").union(
            make_sales("3/5/2023 9:00", "4/5/2023 9:00", description="MUG")
        ),
    )
    mart.catch_up(silver)
    assert silver.lines([1]).count() == 2
    assert_rows_equal(
        mart.restatement(1).select("year_month", "revenue", "status"),
        [
            ("2023-01", 2, "unchanged"),
            ("2023-02", 2, "unchanged"),
            ("2023-03", 4, "restated"),
            ("2023-04", 2, "new"),
        ],
    )

    silver.merge(2, make_sales("4/5/2023 9:00", description="MUG"))
    mart.catch_up(silver)
    assert silver.lines([2]).isEmpty() and mart.table.changes(2).isEmpty()


def test_customers_and_countries_are_updated_without_reading_old_history(
    spark, tmp_path
):
    def make_sales(*rows: tuple):
        return make_df(
            spark,
            [
                (invoice_no, "A", "mug", 1, date, 2, 7, country)
                for invoice_no, date, country in rows
            ],
            INVOICE_LINES_SCHEMA,
        )

    silver = SilverStore(spark, f"{tmp_path}/silver")
    mart = CustomerMart(spark, f"{tmp_path}/customers")
    countries = CountryHistory(spark, f"{tmp_path}/countries")

    def load_batch(batch_id: int, lines) -> None:
        silver.merge(batch_id, lines)
        mart.catch_up(silver)
        countries.merge(batch_id, silver.lines([batch_id]))

    load_batch(0, make_sales(("100001", "1/5/2023 9:00", "Peru")))
    patterns = [
        "silver/*/*/*.parquet",
        "customers/invoices/*/*/*.parquet",
        "countries/sightings/*/*/*.parquet",
    ]
    january_files = [next(tmp_path.glob(pattern)) for pattern in patterns]
    load_batch(1, make_sales(("536001", "3/5/2023 9:00", "Peru")))
    # Corrupt January's lines, invoices and country observations so that any read of them fails.
    for file in january_files:
        file.write_bytes(b"not parquet")
    load_batch(
        2,
        make_sales(
            ("536001", "2/5/2023 9:00", "Chile"), ("536002", "4/5/2023 9:00", "Peru")
        ),
    )
    assert collect_rows(mart.table.read(), "frequency", "monetary") == [(3, 8)]
    periods = countries.table.read().select(F.month("valid_from"), "country")
    assert_rows_equal(periods, [(1, "Peru"), (2, "Chile"), (3, "Peru")])


@parametrize_queries("silver_compaction", on=["odd"])
def test_compaction_writes_one_file_per_month_and_preserves_rows(result):
    assert_rows_equal(
        [row[:4] for row in result.rows],
        run_sql(sql.LOADS_AND_LINES_PER_MONTH, result.data_dir)[1],
    )
    assert all(
        files_before >= loads and files_after == 1
        for _, loads, _, _, files_before, files_after, _ in result.rows
    )


def test_compaction_is_failure_safe_and_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    deliveries = read_table(spark, odd_dir, "invoice_deliveries")
    silver = SilverStore(spark, str(tmp_path))
    silver.merge(0, deliveries.filter("record_id % 4 = 0"))
    # Treat the first batch as if a previous run had written it.
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    filesystem._CREATED_IN_CURRENT_RUN.difference_update(
        {str(file.parents[1]) for file in previous_run_files}
    )
    silver.merge_backlog(deliveries.withColumn("batch", F.col("record_id") % 3 + 1))
    expected = collect_rows(silver.lines())

    with monkeypatch.context() as patch, pytest.raises(LoadMismatchError):
        original_write = batches.AppendTable._write
        patch.setitem(
            vars(silver.table),
            "_write",
            lambda df, *args: original_write(silver.table, df.limit(5), *args),
        )
        silver.compact()
    assert_rows_equal(silver.lines(), expected)

    leftovers = silver.compact()
    assert_rows_equal(silver.lines(), expected)
    assert leftovers and all(file.exists() for file in previous_run_files)
    active_files = set(silver.lines().inputFiles())
    assert all(
        f"file://{file}" in active_files
        for file in tmp_path.glob("segment=backlog*/*/*.parquet")
    )
    silver.compact()
    silver.merge(9, deliveries)
    assert set(silver.lines().inputFiles()) == active_files


def test_derived_columns_are_added_after_the_last_shuffle(
    screened, recorder, odd_dir, tmp_path
):
    screened.conf.set("spark.sql.adaptive.enabled", "true")
    plans = recorder.watch(screened)
    silver = SilverStore(screened, str(tmp_path))
    for batch_id, table in enumerate(["invoice_lines", "invoice_deliveries"]):
        silver.merge(batch_id, read_table(screened, odd_dir, table))
    pre_shuffle_plans = [
        plan.partition("REBALANCE")[2] for plan in plans if "REBALANCE" in plan
    ]
    assert len(pre_shuffle_plans) == 2
    assert not any("line_total" in plan for plan in pre_shuffle_plans)

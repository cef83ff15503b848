"""Gold layer: the six persisted marts and the tables published from silver and gold."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.frames import explode_labelled_rows, union_with_label
from tallyhouse.retail import marts, rfm
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import replace_csv
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.layers import read_layer, overwrite_and_verify_layer
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Mart:
    """Mart definition: builder, amount column, SQL sort expression and SQL predicate matching the lines it excludes."""

    build: Callable[[DataFrame], DataFrame]
    amount: str
    order: str
    unassigned: str


_MISSING_PRODUCT_FILTER = "(stock_code IS NULL OR description IS NULL)"

MARTS = {
    "daily_metrics": Mart(
        marts.daily_metrics, "revenue", "sale_date", "invoice_ts IS NULL"
    ),
    "monthly_metrics": Mart(
        marts.monthly_metrics, "revenue", "year_month", "invoice_ts IS NULL"
    ),
    "country_metrics": Mart(
        marts.country_metrics, "revenue", "-revenue", "country IS NULL"
    ),
    "product_performance": Mart(
        partial(marts.product_performance, stored=True),
        "revenue",
        "-revenue",
        _MISSING_PRODUCT_FILTER,
    ),
    "customer_rfm": Mart(rfm.customer_rfm, "monetary", "customer_id", "false"),
    "product_returns": Mart(
        marts.product_returns,
        "returned_value",
        "returned_value",
        f"is_return AND {_MISSING_PRODUCT_FILTER}",
    ),
}
_ORDER_BASED_MARTS = {
    "daily_metrics",
    "monthly_metrics",
    "country_metrics",
    "customer_rfm",
}

DIMENSIONS = {"dim_customer": marts.dim_customer, "dim_product": marts.dim_product}
LINES_TABLE = "silver_clean"
PUBLISHED_TABLES = (LINES_TABLE, *MARTS, *DIMENSIONS)
MONEY_COLUMNS = {
    LINES_TABLE: "line_total",
    **{name: mart.amount for name, mart in MARTS.items()},
}


def prepare_mart_inputs(
    silver: DataFrame, mart_names: Collection[str]
) -> dict[str, DataFrame]:
    """Return the input DataFrame for each of the given marts.

    Marts that need no product columns share one materialized order-level aggregate. It is about a tenth the size
    of the lines, which are then scanned and shuffled once instead of four times.
    """
    inputs = dict.fromkeys(mart_names, silver)
    if order_marts := _ORDER_BASED_MARTS.intersection(mart_names):
        inputs |= dict.fromkeys(
            order_marts,
            materialize(marts.aggregate_by_order(silver, ["invoice_ts", "country"])),
        )
    return inputs


def build_mart(lines: DataFrame, path: str, name: str) -> DataFrame:
    """Overwrite one mart under the gold directory `path`, even if the result is empty, and read it back."""
    return overwrite_and_verify_layer(MARTS[name].build(lines), f"{path}/{name}")[0]


def build_gold(silver: DataFrame, path: str) -> dict[str, DataFrame]:
    """Overwrite all marts and read them back."""
    inputs = prepare_mart_inputs(silver, MARTS)
    return run_concurrently(
        silver.sparkSession, lambda name: build_mart(inputs[name], path, name), MARTS
    )


def read_gold(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read all marts, failing if any is incomplete."""
    return run_concurrently(
        spark, lambda name: read_layer(spark, f"{path}/{name}"), MARTS
    )


def build_dimensions(silver: DataFrame, path: str) -> dict[str, DataFrame]:
    """Overwrite both dimensions under the gold directory `path` and read them back."""

    def build_dimension(name: str) -> DataFrame:
        return overwrite_and_verify_layer(DIMENSIONS[name](silver), f"{path}/{name}")[0]

    return run_concurrently(silver.sparkSession, build_dimension, DIMENSIONS)


def control_totals(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each table's row_count and total amount, which is null for tables without a monetary column."""

    def compute_totals(name: str) -> DataFrame:
        amount = (
            total(MONEY_COLUMNS[name])
            if name in MONEY_COLUMNS
            else F.lit(None).cast("decimal(38,3)")
        )
        return tables[name].select(
            F.count("*").alias("row_count"), amount.alias("amount")
        )

    return union_with_label({name: compute_totals(name) for name in tables}, label_col)


def reconcile(silver: DataFrame, gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row_count, amount and the unassigned amount that accounts for its difference from silver."""
    unassigned_totals = {
        name: {"unassigned": total("line_total", F.expr(MARTS[name].unassigned))}
        for name in gold
    }
    return control_totals(gold, "mart").join(
        silver.select(explode_labelled_rows("mart", unassigned_totals)), "mart"
    )


def export_to_csv(
    spark: SparkSession, gold: Mapping[str, DataFrame], path: str
) -> DataFrame:
    """Overwrite one globally sorted CSV directory per mart and return control totals read back from the files."""

    def export_mart(name: str) -> DataFrame:
        return replace_csv(
            gold[name].orderBy(F.expr(MARTS[name].order)), f"{path}/{name}"
        )

    return control_totals(run_concurrently(spark, export_mart, gold), "mart")


def export_to_database(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: Database
) -> DataFrame:
    """Overwrite the tables sequentially in an external database and return the control totals it reports."""
    for name, df in tables.items():
        database.replace_table(name, df)
    return union_with_label(
        {
            name: database.totals(spark, name, MONEY_COLUMNS.get(name))
            for name in tables
        },
        "table_name",
    )

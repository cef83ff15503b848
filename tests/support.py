"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import product
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


@dataclass(frozen=True)
class QueryResult:
    """A query's output for a data directory, with the physical plans of all executed steps."""

    name: str
    data_dir: str
    columns: list[tuple[str, str]]
    rows: list[tuple]
    plan: str

    def table(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=[name for name, _ in self.columns])

    def sql(self, sql: str) -> pd.DataFrame:
        """Run DuckDB SQL over the same input data and return a pandas DataFrame."""
        columns, rows = run_sql(sql, self.data_dir)
        return pd.DataFrame(rows, columns=[name for name, _ in columns])


def parametrize_queries(
    *names: str, on: Sequence[str] = ("sf0.01", "odd")
) -> pytest.MarkDecorator:
    """Parametrize the `result` fixture so a test runs once per query and dataset."""
    return pytest.mark.parametrize(
        "result", list(product(names, on)), indirect=True, ids="-".join
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting decimals to floats and selecting `columns` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL over the tables in `data_dir` and return the (name, type) column pairs and the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def _sort_key(row: tuple) -> list[str]:
    return [
        (
            f"{float(value) + 0:.12g}"
            if isinstance(value, (int, float, Decimal))
            else repr(value)
        )
        for value in row
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicate counts, with a float tolerance of 1e-11."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on this same DataFrame, it is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count the rows in all shuffles whose schema includes `column`. Requires adaptive execution to be disabled."""
    row_count = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            row_count += node.execute().count()
    return row_count


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows. Decimal values may be given as numbers or strings."""

    def coerce(value: object, field: StructField) -> object:
        return (
            Decimal(str(value))
            if value is not None and isinstance(field.dataType, DecimalType)
            else value
        )

    records = [
        {
            field.name: coerce(value, field)
            for value, field in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))

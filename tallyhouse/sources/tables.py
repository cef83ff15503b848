"""The input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingInputError
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.session import apply_partition_size_defaults
from tallyhouse.sources.filesystem import SharedPath


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema and bounded partition sizes; see `apply_partition_size_defaults`."""
    path = table_path(data_dir, name)
    if not SharedPath(spark, path).exists():
        raise MissingInputError(f"No table {name} at {path}")
    return (
        apply_partition_size_defaults(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(path)
    )

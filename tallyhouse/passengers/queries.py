"""Passenger pipeline queries, each run against the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.sources.layers import overwrite_layer
from tallyhouse.sources.scratch import make_scratch_path, make_unique_name
from tallyhouse.sources.tables import read_table


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passenger_manifest")

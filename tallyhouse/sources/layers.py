"""Parquet layers that are fully overwritten on every run.

Spark writes a success marker after the last file of a job. A directory without it is treated as incomplete and is
never read.
"""

import json
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import (
    EmptyInputError,
    JobError,
    LoadMismatchError,
    MissingInputError,
)
from tallyhouse.sources.filesystem import SharedPath

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

# Used when the session sets no codec. Spark's default, Snappy, compresses text poorly once it outgrows dictionary encoding.
DEFAULT_CODEC = "zstd"

# Always write the success marker and overwrite all existing partitions, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

# Name prefixes of the data files, partition directories and metadata that Spark writes.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?part-|\w+=|\.?_|\.spark-staging-")


def is_layer_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the layer has a success marker."""
    return SharedPath(spark, f"{path}/{SUCCESS_MARKER}").exists()


def _require_complete_layer(spark: SparkSession, path: str) -> None:
    if not is_layer_complete(spark, path):
        raise MissingInputError(f"No complete layer at {path}")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything other than Spark output, so that a mistyped path cannot cause data loss."""
    target = SharedPath(spark, path)
    if not target.exists() or is_layer_complete(spark, path):
        return
    names = [
        child_path.rpartition("/")[2]
        for child_path in SharedPath(spark, f"{path}/*").matches()
    ]
    if target.is_file() or not all(_SPARK_OUTPUT_PATTERN.match(name) for name in names):
        raise JobError(
            f"{path} holds other files than an earlier run's output and will not be replaced"
        )


def require_non_empty(df: DataFrame, dataset_name: str) -> DataFrame:
    """Return the DataFrame unchanged, or raise `EmptyInputError` if it is empty."""
    if df.isEmpty():
        raise EmptyInputError(f"No rows in {dataset_name}")
    return df


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer, or raise `MissingInputError` if it is missing or incomplete."""
    _require_complete_layer(spark, path)
    return spark.read.parquet(path)


def overwrite_layer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the layer with `df`, even if `df` is empty, and return a DataFrame over the written files."""
    require_safe_to_overwrite(df.sparkSession, path)
    codec = df.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", DEFAULT_CODEC
    )
    writer = df.write.options(compression=codec, **_WRITE_OPTIONS)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    _require_complete_layer(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_and_verify_layer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Like `overwrite_layer`, but also return the written row count and verify it against the rows read back."""
    observation = Observation()
    written_df = overwrite_layer(
        df.observe(observation, F.count("*").alias("rows")), path, partition_by
    )
    written_count = observation.get["rows"]
    verify_row_count(path, expected=written_count, actual=written_df.count())
    return written_df, written_count


def write_metrics(
    spark: SparkSession, path: str, metrics: Mapping[str, object]
) -> None:
    """Log a stage's summary metrics and write them to a JSON file."""
    logger.info("%s: %s", path, metrics)
    SharedPath(spark, path).write_text(json.dumps(metrics, indent=2))


def verify_row_count(dataset_name: str, *, expected: int, actual: int) -> None:
    """Raise `LoadMismatchError` if the row counts differ, which means a load dropped or duplicated rows."""
    if expected != actual:
        raise LoadMismatchError(
            f"{dataset_name} holds {actual} rows, but {expected} were written"
        )

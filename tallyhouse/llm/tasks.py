"""Helpers for running this package's NumPy code in Spark tasks on bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from typing import TypeVar
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import tallyhouse
from tallyhouse.llm.arrays import prefix_sums, find_runs
from tallyhouse.sources.filesystem import SharedPath
from tallyhouse.sources.scratch import make_scratch_path

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays derived from a slice to fit in a CPU core's cache.
SLICE_BYTES = 1 << 19

# With the 64 MB default, the executor and its Python worker each use several times that much memory per task.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIPPED_CONTEXTS: set[SparkContext] = set()


def prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, and ship this package to the executors."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless it was already shipped or loaded from an archive."""
    package_dir = Path(tallyhouse.__file__).parent
    if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = SharedPath(spark, f"{make_scratch_path(spark, 'library')}.zip")
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.absolute())
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session and apply `func` to each partition's iterator of Arrow batches."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Prepare the session and apply `func` to each group. The caller must bound the group size."""
    prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about `target_bytes` of `text`. Texts are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, count in zip(
            *find_runs(prefix_sums(lengths)[:-1] // target_bytes), strict=True
        ):
            yield batch.slice(start, count)


def batch_by_weight(
    items: Iterable[Item], weight_func: Callable[[Item], int], target_weight: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total weight reaches `target_weight`."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_func(item)
        if total_weight >= target_weight:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch

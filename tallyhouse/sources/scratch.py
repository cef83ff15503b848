"""Intermediate tables materialized in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.errors import JobError
from tallyhouse.sources.filesystem import SharedPath

_APPLICATION_DIRS: dict[tuple[SparkContext, str], str] = {}
_DIR_CREATION_LOCK = threading.Lock()
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE = threading.local()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`. Fall back to a temporary directory only in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise JobError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return context.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _get_application_dir(spark: SparkSession) -> str:
    """Return the application's scratch directory. Sessions share it because each micro-batch gets a new session."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with _DIR_CREATION_LOCK:
        if (spark.sparkContext, checkpoint_dir) not in _APPLICATION_DIRS:
            app_dir = f"{checkpoint_dir.rstrip('/')}/tallyhouse-{uuid4().hex}"
            SharedPath(spark, app_dir).make_temporary_folder()
            _APPLICATION_DIRS[spark.sparkContext, checkpoint_dir] = app_dir
    return _APPLICATION_DIRS[spark.sparkContext, checkpoint_dir]


def make_unique_name(prefix: str) -> str:
    """Generate a directory, namespace or database name that is unique across runs."""
    return f"{prefix}_{uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_application_dir(spark)}/{make_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint. Parquet also provides accurate size statistics for join
    planning and allows column pruning in downstream reads.
    """
    path = make_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    getattr(_SCOPE, "stored", []).append(materialized_df)
    return materialized_df


def release(*stored: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Those DataFrames must not be read afterwards."""
    for df in stored:
        SharedPath(df.sparkSession, _MATERIALIZED_PATHS.pop(df)).remove_if_own()


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """On exit, release the DataFrames this thread materialized in the block, except those added to the yielded list."""
    outer_scope = vars(_SCOPE).pop("stored", None)
    retained_dfs = []
    _SCOPE.stored = []
    try:
        yield retained_dfs
    finally:
        release(
            *[
                df
                for df in vars(_SCOPE).pop("stored")
                if df in _MATERIALIZED_PATHS and df not in retained_dfs
            ]
        )
        if outer_scope is not None:
            _SCOPE.stored = outer_scope + retained_dfs


def materialize_result(compute: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of `compute` and release its intermediate tables."""
    with scratch_scope() as retained_dfs:
        retained_dfs.append(materialize(compute(*args)))
    return retained_dfs[0]


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return global aggregates observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()

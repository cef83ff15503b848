"""Registry of queries by name. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import queries as analytics
from tallyhouse.incremental import queries as incremental
from tallyhouse.models import queries as models
from tallyhouse.passengers import queries as passengers
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.retail import queries as retail
from tallyhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        plans,
        retail,
        passengers,
        quality,
        analytics,
        incremental,
        streaming,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

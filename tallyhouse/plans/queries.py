"""End-to-end pipelines that read the raw tables in a data directory and write to a temporary data lake."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import RunStoppedError
from tallyhouse.functions.dates import date_of
from tallyhouse.operators.frames import cast_decimals_to_double, union_with_label
from tallyhouse.plans.delivery_load import DeliveryLoad
from tallyhouse.plans.parquet_refresh import refresh_parquet_layers
from tallyhouse.plans.retail_refresh import (
    RetailRefresh,
    dataset_totals,
    publish_tables,
    stage_report,
)
from tallyhouse.retail import gold, reports, silver
from tallyhouse.retail.inputs import RAW_LINES_TABLE, read_raw_lines
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layers import is_layer_complete, read_layer, require_non_empty
from tallyhouse.sources.scratch import materialize, make_scratch_path
from tallyhouse.sources.tables import read_table


def delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by interrupting, resuming and replaying the latest batch. Return control totals per step."""
    root = make_scratch_path(spark, "nightly")
    deliveries = read_table(spark, data_dir, "invoice_deliveries")
    is_latest_batch = (
        date_of("ingested_at") == deliveries.agg(F.max(date_of("ingested_at"))).scalar()
    )

    def run_interrupted_load(_: DeliveryLoad) -> None:
        with suppress(RunStoppedError):
            DeliveryLoad(spark, root, should_stop=lambda: True).merge(
                2, deliveries.filter(is_latest_batch)
            )

    steps = {
        "start": lambda load: load.start(read_raw_lines(spark, data_dir)),
        "caught_up": lambda load: load.merge(1, deliveries.filter(~is_latest_batch)),
        "stopped": run_interrupted_load,
        "resumed": DeliveryLoad.resume,
        "replayed": lambda load: load.merge(2, deliveries.filter(is_latest_batch)),
    }
    totals_by_step = {}
    for step_name, step in steps.items():
        step(DeliveryLoad(spark, root))
        totals_by_step[step_name] = materialize(
            DeliveryLoad(spark, root).control_totals()
        )
    return cast_decimals_to_double(union_with_label(totals_by_step, "moment"))

"""Daily retail refresh: build the bronze, silver, gold and published tables, each from the persisted upstream layer."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.errors import RunStoppedError
from tallyhouse.operators.frames import union_with_label
from tallyhouse.plans.layout import Lake
from tallyhouse.plans.runs import Journal, run_stages
from tallyhouse.retail import bronze, gold, silver
from tallyhouse.session import run_concurrently


@dataclass(frozen=True)
class RetailRefresh:
    """Full refresh of a lake from a CSV path, a DataFrame of raw files or a DataFrame of typed invoice lines.

    `strict_dates` fails the run on an unparseable date, and `by_header` maps CSV columns by header name.
    `should_stop` is polled before each stage and each mart; if it returns True, the run stops gracefully with
    `RunStoppedError` and can be resumed. Readers see the previous run's layers and tables until this run completes.
    """

    lake: Lake
    source: str | DataFrame
    source_name: str = "invoices"
    strict_dates: bool = False
    marts_at_once: int = len(gold.MARTS)
    should_stop: Callable[[], bool] | None = None
    by_header: bool = False

    def run(self, run_at: datetime | None = None, *, resume: bool = False) -> Journal:
        """Rebuild all outputs or, with `resume`, run only the incomplete steps of the lake's latest run."""
        stages = {
            "bronze": self._bronze,
            "silver": self._silver,
            "gold": self._gold,
            "load": self._load,
        }
        return run_stages(
            self.lake.spark, self.lake.root, stages, run_at, resume=resume
        )

    def _bronze(self, journal: Journal) -> None:
        lake = self._begin_stage(journal)
        bronze.build_bronze(
            lake.spark,
            self.source,
            lake.bronze,
            self.source_name,
            journal.run_at,
            self.by_header,
        )

    def _silver(self, journal: Journal) -> None:
        lake = self._begin_stage(journal)
        raw_lines = bronze.read_bronze(lake.spark, lake.bronze)
        silver.build_silver(
            raw_lines,
            lake.silver,
            self.source_name,
            journal.run_at,
            strict=self.strict_dates,
        )

    def _gold(self, journal: Journal) -> None:
        lake = self._begin_stage(journal)
        pending_marts = [name for name in gold.MARTS if not journal.is_complete(name)]
        inputs = gold.prepare_mart_inputs(
            silver.read_silver(lake.spark, lake.silver), pending_marts
        )

        def build_and_record_mart(name: str) -> None:
            self._stop_if_asked()
            gold.build_mart(inputs[name], lake.gold, name)
            journal.record_completion(name)

        run_concurrently(
            lake.spark, build_and_record_mart, pending_marts, self.marts_at_once
        )

    def _load(self, journal: Journal) -> None:
        publish_tables(self._begin_stage(journal))

    def _begin_stage(self, journal: Journal) -> Lake:
        self._stop_if_asked()
        return self.lake.for_run(journal)

    def _stop_if_asked(self) -> None:
        if self.should_stop and self.should_stop():
            raise RunStoppedError(
                f"The refresh of {self.lake.root} was stopped; resume it to finish"
            )


def publish_tables(lake: Lake) -> dict[str, str]:
    """Write both dimensions, commit them together with the silver table and marts, and return each table's path."""
    gold.build_dimensions(silver.read_silver(lake.spark, lake.silver), lake.gold)
    table_paths = {name: f"{lake.gold}/{name}" for name in gold.PUBLISHED_TABLES} | {
        gold.LINES_TABLE: lake.silver
    }
    lake.warehouse.register(table_paths)
    return table_paths


def dataset_totals(lake: Lake) -> DataFrame:
    """Return row_count and amount for the bronze layer and each published table."""
    published = {name: lake.warehouse.table(name) for name in gold.PUBLISHED_TABLES}
    return gold.control_totals(
        {"bronze_ingest": bronze.read_bronze(lake.spark, lake.bronze), **published},
        "dataset",
    )


def stage_report(lake: Lake, journal: Journal) -> DataFrame:
    """Return the attempt count and total output row_count for each stage of a completed run."""
    outputs = {
        "bronze": {"bronze": bronze.read_bronze(lake.spark, lake.bronze)},
        "silver": {"silver": silver.read_silver(lake.spark, lake.silver)},
        "gold": gold.read_gold(lake.spark, lake.gold),
        "load": {name: lake.warehouse.table(name) for name in gold.PUBLISHED_TABLES},
    }
    stage_totals = {
        stage: gold.control_totals(tables, "output").selectExpr(
            f"{journal.attempts(stage)} AS attempts", "sum(row_count) AS row_count"
        )
        for stage, tables in outputs.items()
    }
    return union_with_label(stage_totals, "stage")

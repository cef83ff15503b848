"""Run the jobs from a shell or a scheduler. The exit status is 0 on success."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import JobError
from tallyhouse.operators import profiling
from tallyhouse.passengers.publish import load_database
from tallyhouse.plans.delivery_load import DeliveryLoad
from tallyhouse.plans.layout import Lake
from tallyhouse.plans.parquet_refresh import refresh_parquet_layers
from tallyhouse.plans.passenger_refresh import declared_tables, refresh_passengers
from tallyhouse.plans.retail_refresh import RetailRefresh, dataset_totals
from tallyhouse.quality.queries import LINE_MEASURES
from tallyhouse.registry import QUERIES
from tallyhouse.retail import gold, reports, silver
from tallyhouse.schemas import INVOICE_DELIVERIES_SCHEMA, INVOICE_LINES_SCHEMA
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import read_csv, replace_csv
from tallyhouse.sources.filesystem import SharedPath
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.layers import read_layer, overwrite_layer
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming import layers, marts, monitors
from tallyhouse.streaming.runtime import read_stream

PASSWORD_ENV_VAR = "TALLYHOUSE_JDBC_PASSWORD"
PREVIEW_ROWS = 200
_SOURCE_HELP = "CSV files, or a table whose name ends in .parquet"

DELIVERY_STREAMS = {
    "silver": layers.silver_stream,
    "daily-metrics": marts.daily_metrics_stream,
    "customer-activity": marts.customer_activity_stream,
    "country-windows": marts.country_windows_stream,
    "quality": monitors.quality_stream,
    "late-lines": monitors.late_lines_stream,
}


def _show(result: DataFrame) -> None:
    result.show(PREVIEW_ROWS, truncate=60)


def _show_or_write(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output is None:
        _show(result)
    elif SharedPath(result.sparkSession, args.output).exists():
        raise JobError(f"{args.output} exists already; name a new folder")
    elif args.format == "csv":
        replace_csv(result, args.output)
    else:
        overwrite_layer(result, args.output)


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.root, args.namespace)


def _build_database(args: argparse.Namespace) -> Database:
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(args.url, {key: value for key, value in login.items() if value})


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> str | DataFrame:
    return (
        spark.read.parquet(args.source)
        if args.source.rstrip("/").endswith(".parquet")
        else args.source
    )


def retail_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from invoice files and publish the tables."""
    should_stop = SharedPath(spark, args.stop_file).exists if args.stop_file else None
    lake = _build_lake(spark, args)
    options = {
        "strict_dates": args.strict_dates,
        "by_header": args.by_header,
        "should_stop": should_stop,
    }
    RetailRefresh(lake, _resolve_source(spark, args), args.source, **options).run(
        args.run_at, resume=args.resume
    )
    _show(dataset_totals(lake))


def parquet_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the lighter, Parquet-only layers and marts."""
    refresh_parquet_layers(
        _build_lake(spark, args),
        _resolve_source(spark, args),
        args.source,
        args.run_at,
        resume=args.resume,
    )


def passenger_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the passenger layers and summaries and publish their tables."""
    lake = _build_lake(spark, args)
    closing_report = refresh_passengers(
        lake, _resolve_source(spark, args), resume=args.resume
    )
    _show(read_layer(spark, lake.profile))
    _show(read_layer(spark, f"{lake.gold}/survival_rates"))
    _show(closing_report)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer one standard report from the published tables, or the headlines of all."""
    warehouse = _build_lake(spark, args).warehouse.attach()
    _show_or_write(
        (
            reports.run_report(warehouse, args.name)
            if args.name
            else reports.report_pack(warehouse)
        ),
        args,
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement over the published tables, or list them with their row counts."""
    warehouse = _build_lake(spark, args).warehouse.attach()
    _show_or_write(
        spark.sql(args.statement) if args.statement else warehouse.inventory(), args
    )


def quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the stored silver layer's gaps, value ranges, score and grade."""
    lines = silver.read_silver(spark, _build_lake(spark, args).silver)
    _show(profiling.column_completeness(lines))
    _show(profiling.numeric_summary(lines, LINE_MEASURES))
    _show(profiling.quality_score(lines))


def profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the types, gaps, statistics and quality score of any CSV or Parquet table."""
    source = _resolve_source(spark, args)
    table = (
        source
        if isinstance(source, DataFrame)
        else materialize(read_csv(spark, source, encoding=args.encoding))
    )
    _show(profiling.schema_report(table))
    _show(profiling.profile(table))
    _show(profiling.quality_score(table))


def export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored marts as sorted CSV files into the lake's folder csv."""
    lake = _build_lake(spark, args)
    _show(gold.export_to_csv(spark, gold.read_gold(spark, lake.gold), lake.csv))


def export_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the published marts and dimensions, and on request the clean lines, to a SQL database."""
    warehouse = _build_lake(spark, args).committed().warehouse.attach()
    names = [
        name
        for name in gold.PUBLISHED_TABLES
        if args.with_lines or name != gold.LINES_TABLE
    ]
    _show(
        gold.export_to_database(
            spark,
            {name: warehouse.table(name) for name in names},
            _build_database(args),
        )
    )


def export_passengers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the three passenger tables to a SQL database, and show their counts and survival rates from there."""
    _show(
        load_database(
            spark,
            declared_tables(_build_lake(spark, args).committed()),
            _build_database(args),
        )
    )


def load_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start the incrementally kept tables from a Parquet export of invoice lines."""
    DeliveryLoad(spark, args.root).start(
        spark.read.schema(INVOICE_LINES_SCHEMA).parquet(args.source)
    )


def load_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet batch of deliveries into the incrementally kept tables."""
    DeliveryLoad(spark, args.root).merge(
        args.batch, spark.read.schema(INVOICE_DELIVERIES_SCHEMA).parquet(args.source)
    )


def resume_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish an interrupted batch of deliveries, if there is one, and show the totals that readers see."""
    load = DeliveryLoad(spark, args.root)
    load.resume()
    _show(load.control_totals())


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of the incrementally kept silver layer, and list the folders that can now be removed."""
    load = DeliveryLoad(spark, args.root)
    for folder in load.compact():
        print(f"{load.silver.table.path}/{folder}")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from a folder: of CSV files for bronze, of Parquet deliveries for all others."""
    if args.name == "bronze":
        job = layers.bronze_stream(
            layers.read_text_stream(spark, args.source), args.output
        )
    elif args.name == "price-alerts":
        if not args.products:
            raise JobError("price-alerts needs --products")
        deliveries = read_stream(spark, args.source, INVOICE_DELIVERIES_SCHEMA)
        job = monitors.price_alerts_stream(deliveries, args.output, args.products)
    else:
        job = DELIVERY_STREAMS[args.name](
            read_stream(spark, args.source, INVOICE_DELIVERIES_SCHEMA), args.output
        )
    job.start(args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the raw tables of a data folder."""
    _show_or_write(QUERIES[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, named and described by its function."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *, namespace: str | None = None, output: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if namespace:
            added.add_argument(
                "--root", required=True, help="the lake's folder on shared storage"
            )
            added.add_argument(
                "--namespace",
                default=namespace,
                help="of the published tables (%(default)s)",
            )
        if output:
            added.add_argument(
                "--output",
                help="a new folder for the result, instead of printing its start",
            )
            added.add_argument(
                "--format", choices=["parquet", "csv"], default="parquet"
            )
        return added

    def refresh_command(run: Callable, namespace: str) -> argparse.ArgumentParser:
        added = command(run, namespace=namespace)
        added.add_argument("--source", required=True, help=_SOURCE_HELP)
        added.add_argument(
            "--resume",
            action="store_true",
            help="finish the latest run instead of starting anew",
        )
        return added

    retail = refresh_command(retail_refresh, "retail")
    retail.add_argument(
        "--strict-dates", action="store_true", help="fail on a date that cannot be read"
    )
    retail.add_argument(
        "--by-header",
        action="store_true",
        help="find each file's columns by their names",
    )
    retail.add_argument("--stop-file", help="stop cleanly as soon as this file exists")
    for stamped in (retail, refresh_command(parquet_refresh, "retail")):
        stamped.add_argument(
            "--run-at",
            type=datetime.fromisoformat,
            help="the time to stamp rows with (now)",
        )
    refresh_command(passenger_refresh, "passengers")

    command(report, namespace="retail", output=True).add_argument(
        "name", nargs="?", choices=reports.REPORTS
    )
    command(sql, namespace="retail", output=True).add_argument("statement", nargs="?")
    command(quality, namespace="retail")
    inspecting = command(profile)
    inspecting.add_argument("--source", required=True, help=_SOURCE_HELP)
    inspecting.add_argument(
        "--encoding", default="UTF-8", help="of CSV files (%(default)s)"
    )
    command(export_csv, namespace="retail")
    exporting = command(export_database, namespace="retail")
    exporting.add_argument(
        "--with-lines", action="store_true", help="copy the clean lines too"
    )
    for connecting in (exporting, command(export_passengers, namespace="passengers")):
        connecting.add_argument("--url", required=True, help="the JDBC URL")
        connecting.add_argument(
            "--user", help=f"whose password is taken from {PASSWORD_ENV_VAR}"
        )

    merging = command(load_deliveries)
    merging.add_argument(
        "--batch",
        type=int,
        required=True,
        help="a number that rises by the batch, such as yyyyMMdd",
    )
    loading = (command(load_export), merging)
    for reading in loading:
        reading.add_argument("--source", required=True)
    for keeping in (*loading, command(resume_load), command(compact)):
        keeping.add_argument(
            "--root", required=True, help="the tables' folder on shared storage"
        )

    streaming = command(stream)
    streaming.add_argument(
        "name", choices=["bronze", *DELIVERY_STREAMS, "price-alerts"]
    )
    streaming.add_argument("--source", required=True)
    streaming.add_argument(
        "--output",
        required=True,
        help="the table's folder, which also holds the checkpoint",
    )
    streaming.add_argument(
        "--every",
        help='keep running at an interval such as "1 minute" (catch up and end)',
    )
    streaming.add_argument(
        "--products",
        help="for price-alerts: a copy of dim_product, as sql --output writes it",
    )

    querying = command(query, output=True)
    querying.add_argument("name", choices=QUERIES, metavar="NAME")
    querying.add_argument(
        "--data-dir", required=True, help="the folder with the input tables"
    )
    commands.add_parser("list", help="Name and describe the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:32}{function.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.run(build_session(f"tallyhouse {args.command}"), args)
    except JobError as failure:
        print(f"tallyhouse: {failure}", file=sys.stderr)
        return 1
    return 0

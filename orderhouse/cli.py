"""Clean, load, audit and report on an order warehouse."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from inspect import signature
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderhouse import schemas
from orderhouse.errors import DataError
from orderhouse.plans.catalog import QUERIES
from orderhouse.plans.inputs import Inputs, Locations
from orderhouse.session import build_session
from orderhouse.sources.files import FILE_FORMATS, table_path, write_files
from orderhouse.streaming import (
    customers,
    late_rates,
    order_changes,
    raw_orders,
    totals,
)
from orderhouse.streaming.feeds import read_feed
from orderhouse.warehouse import consolidation, repairs, staged
from orderhouse.warehouse.etl import run_etl
from orderhouse.warehouse.partitioning import Partitioning
from orderhouse.warehouse.store import Warehouse

log = logging.getLogger("orderhouse")

# Each streaming job with the tables that it takes: first its streams, then its static inputs.
STREAM_JOBS: dict[str, tuple[Callable[..., DataStreamWriter], list, list]] = {
    "customers": (customers.keep_dimension, [schemas.RAW_CUSTOMERS], []),
    "orders": (
        raw_orders.keep_fact_and_quarantine,
        [schemas.RAW_ORDERS],
        [schemas.RAW_CUSTOMERS, schemas.EXCHANGE_RATES],
    ),
    "order-changes": (order_changes.keep_fact, [schemas.STAGED_ORDERS], []),
    "lifetime-values": (
        order_changes.keep_lifetime_values,
        [schemas.STAGED_ORDERS],
        [],
    ),
    "late-rates": (
        late_rates.keep_waiting_orders,
        [schemas.RAW_ORDERS, schemas.LATE_RATES],
        [schemas.EXCHANGE_RATES],
    ),
    "daily-revenue": (totals.keep_daily_revenue, [schemas.FCT_ORDERS], []),
    "rejects": (totals.keep_rejects_per_period, [schemas.QUARANTINE], []),
}


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args)
    except (DataError, AnalysisException, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start an empty warehouse with other partitions than the default ones."""
    warehouse = Warehouse(
        spark, args.warehouse, Partitioning(args.partitions, args.ids_per_range)
    )
    if warehouse.pointers.exists():
        raise FileExistsError(f"{args.warehouse} already holds a warehouse")
    warehouse.draft().publish()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the source snapshot into the warehouse."""
    jdbc_options = (
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else None
    )
    outcome = run_etl(
        spark,
        args.source,
        args.warehouse,
        run_id=args.run_id,
        date_formats=args.date_format,
        jdbc_options=jdbc_options,
    )
    print(json.dumps(asdict(outcome) | {"warehouse": args.warehouse}, default=str))


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the shop databases in the table source_databases, each as a run of its own."""
    databases = Inputs(spark, _build_locations(args)).read(schemas.SOURCE_DATABASES)
    consolidation.consolidate(Warehouse(spark, args.warehouse), databases)


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse from existing warehouse tables."""
    inputs = Inputs(spark, _build_locations(args))
    history = filter(inputs.has, (schemas.QUARANTINE, schemas.RUN_LOG))
    tables = (schemas.DIM_CUSTOMERS, schemas.FCT_ORDERS, *history)
    inputs.writable_copy(*tables, location=args.warehouse)


def load_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the staged batches that have no verdict yet."""
    inputs = Inputs(spark, _build_locations(args))
    deliveries = inputs.read_all(schemas.STAGED_CUSTOMERS, schemas.STAGED_ORDERS)
    staged.load_batches(Warehouse(spark, args.warehouse), *deliveries)


def replay_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the quarantined orders that have become valid."""
    inputs = Inputs(spark, _build_locations(args))
    rates = inputs.latest_rates(
        schemas.EXCHANGE_RATES, *filter(inputs.has, [schemas.LATE_RATES])
    )
    repairs.replay_quarantine(Warehouse(spark, args.warehouse), rates, args.date_format)


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert stored orders again at the late rates."""
    corrected = Inputs(spark, _build_locations(args)).latest_rates(schemas.LATE_RATES)
    repairs.restate_amounts(Warehouse(spark, args.warehouse), corrected)


def unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that the published tables no longer use."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the Parquet files in INBOX/<table>/ that a streaming job has not seen yet."""
    job, streamed, static = STREAM_JOBS[args.job]
    if job in (totals.keep_daily_revenue, totals.keep_rejects_per_period):
        spark = totals.create_aggregation_session(spark)
    feeds = [
        read_feed(spark, f"{args.inbox}/{table.name}", table) for table in streamed
    ]
    lookups = Inputs(spark, _build_locations(args)).read_all(*static)
    options = _filter_kwargs(job, date_formats=args.date_format)
    writer = job(Warehouse(spark, args.warehouse), *feeds, *lookups, **options)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query."""
    plan = QUERIES[args.name]
    options = _filter_kwargs(plan, output_dir=args.output, check_day=args.check_day)
    _output_result(plan(spark, _build_locations(args), **options), args.name, args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the tables."""
    inputs = Inputs(spark, _build_locations(args))
    for table in inputs.tables():
        inputs.read(table).createOrReplaceTempView(table.name)
    _output_result(spark.sql(args.statement), "result", args)


def _build_locations(args: argparse.Namespace) -> Locations:
    return Locations(args.data, args.date_format)


def _filter_kwargs(function: Callable, **options: object) -> dict[str, object]:
    parameters = signature(function).parameters
    return {name: value for name, value in options.items() if name in parameters}


def _output_result(result: DataFrame, name: str, args: argparse.Namespace) -> None:
    if args.output:
        write_files(result, table_path(args.output, name, args.format), args.format)
    else:
        result.show(args.rows, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    warehouse, dates, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    dates.add_argument(
        "--date-format", action="append", default=[], help="a non-ISO pattern"
    )
    data = argparse.ArgumentParser(add_help=False, parents=[dates])
    data_help = "folders of tables, warehouses or SQLite files"
    data.add_argument("--data", required=True, nargs="+", help=data_help)
    output.add_argument("--output", help="write the whole result below this folder")
    output.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    output.add_argument(
        "--rows", type=int, default=40, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser("orderhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        added = commands.add_parser(name, help=text, description=text, parents=parents)
        added.set_defaults(command=command)
        return added

    options = add(init, warehouse)
    usual = Partitioning()
    options.add_argument("--partitions", type=int, default=usual.partitions)
    options.add_argument("--ids-per-range", type=int, default=usual.ids_per_range)
    options = add(run, warehouse, dates)
    options.add_argument(
        "--source", required=True, help="a folder, SQLite file or JDBC URL"
    )
    options.add_argument("--run-id", help="default: a random UUID")
    options.add_argument(
        "--jdbc-options", type=Path, help="a JSON file of Spark JDBC options"
    )
    for command in (consolidate, adopt, load_batches, replay_quarantine, restate):
        add(command, warehouse, data)
    add(unused_folders, warehouse)
    options = add(stream, warehouse, dates)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument("--inbox", required=True)
    options.add_argument(
        "--data", nargs="+", default=[], help=f"static inputs: {data_help}"
    )
    options.add_argument("--every", help="keep running, for example every '5 minutes'")
    options = add(query, data, output)
    options.add_argument("name", choices=QUERIES, metavar="NAME")
    options.add_argument("--check-day", type=date.fromisoformat, default=date.today())
    add(sql, data, output).add_argument("statement")
    return parser

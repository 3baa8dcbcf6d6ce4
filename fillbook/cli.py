"""The command line: ``python -m fillbook <command>``. A scheduler can act on the exit code."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

import fillbook
from fillbook.models.book import Book
from fillbook.plans.build import build_models, build_model_inventory, open_warehouse
from fillbook.plans.refresh import RefreshOptions, run_daily_refresh, get_last_run
from fillbook.plans.status import compute_run_totals, build_step_report
from fillbook.quality.gate import run_gate
from fillbook.session import build_session
from fillbook.sources.changes import ChangeLog
from fillbook.sources.delivery import (
    list_delivery_errors,
    load_delivery,
    build_load_summary,
)
from fillbook.sources.parquet import read_input_stream
from fillbook.streaming.history import (
    DistinctTradeStream,
    OrderStateStream,
    SessionStream,
    SettlementStream,
)
from fillbook.streaming.ingest import CsvIngestStream, stream_landed_files
from fillbook.streaming.totals import RiskAlertStream, SegmentStream, VolumeStream
from fillbook.summary import rankings
from fillbook.summary.bundle import build_summary, whole_summary
from fillbook.summary.insights import (
    CONCURRENCY,
    generate_insights,
    get_insight_log,
    latest_insight,
)
from fillbook.summary.service import ChatService

Query = Callable[[SparkSession, str], DataFrame]

# What a command has to show, and whether it succeeded.
CommandResult = tuple[DataFrame, bool]

REPORTS = {
    "customers": lambda warehouse: rankings.customers_by_notional(
        warehouse.table("mart_customer_activity")
    ),
    "risks": lambda warehouse: rankings.risk_by_event_count(
        warehouse.table("mart_risk_signals")
    ),
    "summary": whole_summary,
    "insight": latest_insight,
    "changes": lambda warehouse: ChangeLog(warehouse).by_id(),
}

# Each streaming job, the static models of the book that it needs, and the inputs that it streams.
STREAMS = {
    "csv": (CsvIngestStream, [], []),
    "volume": (VolumeStream, ["instruments"], ["raw_trades"]),
    "segments": (SegmentStream, ["users"], ["raw_trades"]),
    "alerts": (RiskAlertStream, ["users"], ["raw_risk_events"]),
    "orders": (OrderStateStream, [], ["trade_updates"]),
    "distinct": (DistinctTradeStream, [], ["raw_trades"]),
    "settlements": (SettlementStream, [], ["raw_trades", "raw_transactions"]),
    "sessions": (SessionStream, [], ["raw_trades"]),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, or 1 if the data was found unfit."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(fillbook.__name__).setLevel(logging.INFO)
    result, succeeded = options.command(build_session(options.local), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        order = [
            name
            for name in result.columns[:2]
            if name in ("section", rankings.POSITION_COLUMN)
        ]
        (result.orderBy(order) if order else result).show(options.rows, truncate=False)
    return 0 if succeeded else 1


def discover_queries() -> dict[str, Query]:
    """The queries of every subpackage's ``queries`` module, by name."""
    packages = sorted(
        found.name
        for found in resources.files(fillbook).iterdir()
        if (found / "queries.py").is_file()
    )
    modules = (import_module(f"fillbook.{package}.queries") for package in packages)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a module defines, by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def _refresh(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run or resume the daily job: load, build, check and summarize."""
    warehouse = open_warehouse(spark, options.warehouse, options.prefix)
    settings = RefreshOptions(
        source_format=options.format,
        language_model=ChatService.from_environment(),
        model_concurrency=options.concurrency,
        log_changes=options.log_changes,
    )
    run = run_daily_refresh(options.source, warehouse, options.date, settings)
    return compute_run_totals(warehouse, run), run.succeeded


def _status(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Show the steps of the latest daily run."""
    warehouse = open_warehouse(spark, options.warehouse, options.prefix)
    run = get_last_run(warehouse)
    if run is None:
        raise SystemExit(f"no run has been started in {options.warehouse}")
    return build_step_report(warehouse, run), run.succeeded


def _load(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Replace the raw tables with a delivery of CSV files."""
    warehouse = open_warehouse(spark, options.warehouse, options.prefix)
    report = load_delivery(warehouse, options.source)
    return build_load_summary(warehouse, report), not report.failed


def _faults(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """List what keeps a delivery from loading."""
    faults = list_delivery_errors(spark, options.source)
    return faults, faults.isEmpty()


def _build(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Build the nine models from the stored raw tables."""
    warehouse = open_warehouse(spark, options.warehouse, options.prefix)
    build_models(warehouse)
    return build_model_inventory(warehouse), True


def _check(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run the declared checks and list those that fail."""
    verdict = run_gate(open_warehouse(spark, options.warehouse, options.prefix))
    return verdict.report.filter(~col("passed")), verdict.passed


def _insights(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Ask the language model about the current marts, and keep its insight."""
    warehouse = open_warehouse(spark, options.warehouse, options.prefix)
    model = ChatService.from_environment()
    record = generate_insights(
        build_summary(warehouse),
        str(options.date),
        model,
        concurrency=options.concurrency,
    )
    get_insight_log(warehouse).append(record)
    return record, record.first().status not in ("refused", "invalid_reply")


def _show(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Show a report, table or view of the warehouse."""
    warehouse = open_warehouse(spark, options.warehouse, options.prefix)
    return (
        REPORTS[options.name](warehouse)
        if options.name in REPORTS
        else warehouse.table(options.name)
    ), True


def _stream(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run a streaming job over the files that land in a folder."""
    warehouse = open_warehouse(spark, options.warehouse, options.prefix)
    kind, static, streamed = STREAMS[options.name]
    book = Book(warehouse.table)
    job = kind(
        spark,
        f"{warehouse.path}/streams/{options.name}",
        *(getattr(book, name) for name in static),
    )
    streams = [
        read_input_stream(spark, f"{options.source}/{name}", name) for name in streamed
    ]
    job.start(
        *(streams or [stream_landed_files(spark, options.source)]), every=options.every
    ).awaitTermination()
    return job.result(), True


def _query(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run a named query over a folder of Parquet inputs."""
    return discover_queries()[options.name](spark, options.source), True


def _build_parser() -> argparse.ArgumentParser:
    common, source, warehouse, dated = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for so many cores",
    )
    common.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to show (default: %(default)s)",
    )
    source.add_argument("--source", required=True, help="the folder to read")
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    warehouse.add_argument(
        "--prefix",
        default="",
        help="put before the warehouse's database and view names",
    )
    dated.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="the run date (default: today)",
    )
    dated.add_argument(
        "--concurrency",
        type=int,
        default=CONCURRENCY,
        help="requests to the language model at once",
    )

    parser = argparse.ArgumentParser(prog="fillbook", description=fillbook.__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser, **details
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=[*parents, common], **details
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh = add(_refresh, source, warehouse, dated)
    refresh.add_argument("--format", choices=["csv", "parquet"], default="csv")
    refresh.add_argument(
        "--log-changes",
        action="store_true",
        help="log what a CSV delivery adds, removes or rewrites",
    )
    add(_status, warehouse)
    add(_load, source, warehouse)
    add(_faults, source)
    add(_build, warehouse)
    add(_check, warehouse)
    add(_insights, warehouse, dated)
    add(_show, warehouse).add_argument(
        "name", help=f"{', '.join(REPORTS)}, or the name of a table or view"
    )
    stream = add(_stream, source, warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    queries = discover_queries()
    listing = "\n".join(
        f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in sorted(queries.items())
    )
    query = add(
        _query,
        source,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    return parser

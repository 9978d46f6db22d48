"""Command-line interface. Each command is one Spark application that a scheduler can retry."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from webmart.learning import queries as learning_queries
from webmart.models import queries as model_queries
from webmart.operators.dates import filter_dates
from webmart.plans import build, compaction, daily, erasure, loading, refresh, staleness
from webmart.plans import queries as plan_queries
from webmart.quality import queries as quality_queries
from webmart.quality.checks import run_checks
from webmart.quality.reruns import table_fingerprint
from webmart.quality.rules import ALL_CHECKS
from webmart.reports import queries as report_queries
from webmart.runtime import create_literal_df
from webmart.session import build_session
from webmart.sources import queries as source_queries
from webmart.sources.csv_files import export_csv
from webmart.sources.landing import LandingArea
from webmart.sources.tables import FCT_EVENTS, RAW_EVENTS
from webmart.sources.warehouse import Warehouse
from webmart.streaming import activity, events, sessions
from webmart.streaming import queries as stream_queries

_QUERY_MODULES = (
    source_queries,
    plan_queries,
    model_queries,
    quality_queries,
    report_queries,
    stream_queries,
    learning_queries,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "event-fact": events.EventFactStream,
    "unique-events": events.UniqueEventStream,
    "check-monitor": events.CheckMonitorStream,
    "sessions": sessions.SessionStream,
    "channel-report": sessions.ChannelReportStream,
    "active-visitors": activity.ActiveVisitorStream,
    "visits": activity.VisitStream,
    "checkouts": activity.CheckoutStream,
}

_ARGUMENTS = {
    "--date": dict(required=True, type=date.fromisoformat, help="as YYYY-MM-DD"),
    "--dates": dict(
        required=True, type=date.fromisoformat, nargs="+", help="as YYYY-MM-DD"
    ),
    "--events": dict(required=True, help="Parquet files of raw events"),
    "--landing": dict(required=True, help="the landing area's folder"),
    "--warehouse": dict(required=True, help="the warehouse's folder"),
    "--visitors": dict(
        required=True, help="Parquet files with a column user_pseudo_id"
    ),
    "--strict": dict(
        action="store_true", help="keep the old marts if a staging check fails"
    ),
    "--skip-unfit": dict(
        action="store_true", help="load the sound dates and report the rest"
    ),
    "--to": dict(required=True, help="the folder to write to"),
    "--data": dict(required=True, help="the folder of the input tables"),
    "--inbox": dict(required=True, help="the folder in which event files arrive"),
    "--interval": dict(help="keep running, with a batch this often, as in '1 minute'"),
    "statement": dict(help="Spark SQL"),
    "query": dict(choices=QUERIES, metavar="query", help=", ".join(QUERIES)),
    "stream": dict(choices=STREAMS),
}


class CommandFailed(Exception):
    """A command error that is reported as a message without a traceback."""


def _get_landing_area(spark: SparkSession, args: argparse.Namespace) -> LandingArea:
    return LandingArea(spark, args.landing)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _loaded(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    """Return the warehouse. The raw table must exist, so a mistyped path is not read as empty."""
    warehouse = _get_warehouse(spark, args)
    if not warehouse.exists(RAW_EVENTS):
        raise CommandFailed(f"Nothing has been loaded into {warehouse.root}.")
    return warehouse


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write events to a date partition in the landing area."""
    _get_landing_area(spark, args).land_date(spark.read.parquet(args.events), args.date)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load or reload date partitions from the landing area into the raw table."""
    dates = set(args.dates)
    landing = _get_landing_area(spark, args)
    warehouse = _get_warehouse(spark, args)
    if args.skip_unfit:
        return loading.load_valid_dates(dates, landing, warehouse).orderBy("event_date")
    row_counts = sorted(loading.backfill_dates(dates, landing, warehouse).items())
    return create_literal_df(
        spark, row_counts, {"event_date": "date", "rows_stored": "bigint"}
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the marts from the raw table and run data quality checks."""
    warehouse = _loaded(spark, args)
    if not args.strict:
        return build.build_marts(warehouse.read(RAW_EVENTS), warehouse)
    build_result = build.build_marts_gated(warehouse.read(RAW_EVENTS), warehouse)
    if build_result.failed:
        _output_result(build_result.nodes, args)
        raise CommandFailed("Some checks failed.")
    return build_result.nodes


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh the marts from the dates loaded since the last refresh."""
    for day in refresh.refresh_marts(_loaded(spark, args)):
        print(f"{day}: refreshed")


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run all data quality checks on the full stored marts and report failure counts."""
    return run_checks(build.register_models(_loaded(spark, args)), ALL_CHECKS)


def _run_day(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land and load one date, rebuild the marts, show failed checks and report by channel."""
    events_df = spark.read.parquet(args.events)
    run = daily.run_day(
        events_df,
        args.date,
        _get_landing_area(spark, args),
        _get_warehouse(spark, args),
    )
    if run.failed:
        print("Failed checks:")
        run.failed_checks.show(truncate=False)
    return run.report


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show sessions, engagement and revenue per channel from the stored marts."""
    return daily.read_channel_report(_loaded(spark, args))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query raw_events, quarantine, stg_events, fct_events, fct_sessions, dim_traffic_source."""
    for name, df in build.register_models(_loaded(spark, args)).items():
        df.createOrReplaceTempView(name)
    return spark.sql(args.statement)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the given dates of the raw table as CSV."""
    export_csv(filter_dates(_loaded(spark, args).read(RAW_EVENTS), args.dates), args.to)


def _fingerprint(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute row counts and hashes for the given dates of the raw table, to compare runs."""
    raw_df = filter_dates(_loaded(spark, args).read(RAW_EVENTS), args.dates)
    return table_fingerprint(raw_df).orderBy("event_date")


def _stale(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the dates on which the marts no longer match the raw table."""
    return (
        staleness.check_staleness(_loaded(spark, args))
        .filter("stale")
        .orderBy("event_date")
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove visitors from the landing area and from every stored table."""
    visitors_df = spark.read.parquet(args.visitors)
    erasure.erase_visitors(
        visitors_df, _get_landing_area(spark, args), _loaded(spark, args)
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the closed date partitions of the event fact table."""
    for day in compaction.compact(_loaded(spark, args), FCT_EVENTS):
        print(f"{day}: compacted")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any model, check, report or job on a directory of input tables."""
    return QUERIES[args.query](spark, args.data)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the available data, or continuously at a trigger interval."""
    job = STREAMS[args.stream](spark, args.to)
    job.run(args.inbox, args.interval)
    return job.result()


_COMMANDS = {
    "land": (_land, "--events --date --landing"),
    "load": (_load, "--dates --landing --warehouse --skip-unfit"),
    "build": (_build, "--warehouse --strict"),
    "refresh": (_refresh, "--warehouse"),
    "check": (_check, "--warehouse"),
    "run-day": (_run_day, "--events --date --landing --warehouse"),
    "report": (_report, "--warehouse"),
    "sql": (_sql, "statement --warehouse"),
    "export": (_export, "--dates --warehouse --to"),
    "fingerprint": (_fingerprint, "--dates --warehouse"),
    "stale": (_stale, "--warehouse"),
    "erase": (_erase, "--visitors --landing --warehouse"),
    "compact": (_compact, "--warehouse"),
    "query": (_query, "query --data"),
    "stream": (_stream, "stream --inbox --to --interval"),
}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common_parser.add_argument("--name", help="what the catalog calls the warehouse")
    common_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    common_parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="webmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if validation or a strict build fails."""
    args = _build_parser().parse_args(argv)
    try:
        result_df = args.action(build_session(args.local), args)
    except (loading.LoadRefused, CommandFailed) as error:
        print(error, file=sys.stderr)
        return 1
    if result_df is not None:
        _output_result(result_df, args)
    return 0

"""The ``stopwise <command>`` CLI. Each command handler takes a Spark session and the parsed arguments."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stopwise.jobs import archiving, assignments, delivery, gtfs, network_model
from stopwise.jobs.backfill import backfill
from stopwise.jobs.daily import run_day
from stopwise.jobs.ingest import ingest_day
from stopwise.jobs.restate import restate
from stopwise.plans.archive import Archive
from stopwise.plans.network import Network
from stopwise.queries import models, network, pings, planning, service, trips
from stopwise.rules import DEFAULT_RULES, Rules
from stopwise.session import apply_defaults, session_builder
from stopwise.sinks import DayStore
from stopwise.sinks.database import DatabaseStore, ExistingTables
from stopwise.sinks.parquet import ParquetStore
from stopwise.sinks.text import TextStore
from stopwise.sources.database import Database
from stopwise.sources.folders import watch_days
from stopwise.sources.schemas import ASSIGNMENT_CHANGES, BUS_FLEET, BUS_STOPS
from stopwise.streaming import boards, fleet, intake
from stopwise.streaming import trips as live_trips
from stopwise.streaming.feed import read_feed

QUERY_MODULES = (pings, network, trips, service, planning, models)

_STREAM_JOBS = {
    "folders": lambda store, network, rules: intake.FolderIngest(store, rules),
    "intake": lambda store, network, rules: intake.PingIntake(store, rules),
    "positions": fleet.LatestPositions,
    "activity": fleet.LineActivity,
    "sessions": lambda store, network, rules: fleet.VehicleSessions(store, rules),
    "signal-loss": lambda store, network, rules: fleet.SignalLoss(store, rules),
    "arrivals": live_trips.StopArrivals,
    "headways": boards.HeadwayBoard,
    "delays": boards.LinkDelays,
}


def get_archive_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_rules(arguments: Namespace) -> Rules:
    options = {"time_zone": arguments.time_zone, "keep_open": arguments.keep_open}
    return Rules(
        cell_size_m=arguments.cell_size, delay_factor=arguments.delay_factor, **options
    )


def _load_database_config(arguments: Namespace) -> Database:
    return Database(**json.loads(arguments.database.read_text()))


def _load_network(spark: SparkSession, arguments: Namespace) -> Network:
    rules = _build_rules(arguments)
    if arguments.database:
        database = _load_database_config(arguments)
        return Network(
            database.read(spark, BUS_STOPS),
            database.read(spark, BUS_FLEET),
            rules.cell_size_m,
        )
    if arguments.network_model:
        return network_model.load_model(
            ParquetStore(spark, arguments.network_model), rules.cell_size_m
        )
    return Archive(spark, arguments.data_dir, rules).network


def _get_output_store(spark: SparkSession, arguments: Namespace) -> ParquetStore:
    return ParquetStore(spark, arguments.output)


def _get_results_store(spark: SparkSession, arguments: Namespace) -> DayStore:
    if arguments.text:
        return TextStore(spark, arguments.text)
    return (
        DatabaseStore(spark, _load_database_config(arguments))
        if arguments.database
        else _get_output_store(spark, arguments)
    )


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run an archive query."""
    result = get_archive_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest a day folder's pings and quarantine invalid lines."""
    ingest_day(
        arguments.folder, _get_output_store(spark, arguments), arguments.time_zone
    )


def _archive(spark: SparkSession, arguments: Namespace) -> None:
    """Append a day folder's records to the archive in --output, skipping duplicates."""
    archiving.add_day(arguments.folder, _get_output_store(spark, arguments))


def _daily(spark: SparkSession, arguments: Namespace) -> None:
    """Write the waittime and missrate tables for one day folder."""
    if arguments.append and (arguments.text or not arguments.database):
        raise ValueError("--append needs --database, and can't be combined with --text")
    run_day(
        arguments.folder,
        _load_network(spark, arguments),
        _get_output_store(spark, arguments),
        arguments.delay_factor,
        time_zone=arguments.time_zone,
        keep_open=arguments.keep_open,
        results=(
            ExistingTables(spark, _load_database_config(arguments))
            if arguments.append
            else _get_results_store(spark, arguments)
        ),
    )


def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill the waittime and missrate tables for unprocessed day folders under a root folder."""
    output = _get_output_store(spark, arguments)
    results = _get_results_store(spark, arguments)
    log = backfill(
        arguments.folder,
        _load_network(spark, arguments),
        output,
        _build_rules(arguments),
        results,
    )
    log.orderBy("file_day", ascending=False).show()


def _restate(spark: SparkSession, arguments: Namespace) -> None:
    """Restate link delays for the dates affected by a day folder."""
    restate(
        arguments.folder,
        _load_network(spark, arguments),
        _get_output_store(spark, arguments),
        _build_rules(arguments),
    )


def _build_network(spark: SparkSession, arguments: Namespace) -> None:
    """Store the cleaned stops and trackers for later runs, and show lines that fail the readiness check."""
    output = _get_output_store(spark, arguments)
    network_model.build_model(_load_network(spark, arguments), output)
    network_model.check_readiness(output).where("NOT ready").show(truncate=False)


def _assignments(spark: SparkSession, arguments: Namespace) -> None:
    """Merge an archive folder's assignment changes into the stored tracker-to-line table."""
    archive = Archive(spark, arguments.folder)
    assignments.apply_changes(
        archive.table(BUS_FLEET),
        archive.table(ASSIGNMENT_CHANGES),
        _get_output_store(spark, arguments),
    )


def _gtfs(spark: SparkSession, arguments: Namespace) -> None:
    """Export an archive folder's actual trips as GTFS tables."""
    agency = gtfs.Agency(arguments.agency_name, arguments.agency_url)
    gtfs.export_feed(Archive(spark, arguments.folder).plan, arguments.output, agency)
    if arguments.zip:
        gtfs.zip_feed(spark, arguments.output, arguments.zip)


def _delivery(spark: SparkSession, arguments: Namespace) -> None:
    """Write a daily report of planned versus actual trips for an archive folder."""
    delivery.report_delivery(
        Archive(spark, arguments.folder), _get_output_store(spark, arguments)
    )


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job that watches a folder for Parquet files (or day folders, for the 'folders' job)."""
    job = _STREAM_JOBS[arguments.name](
        _get_output_store(spark, arguments),
        _load_network(spark, arguments),
        _build_rules(arguments),
    )
    stream = (watch_days if arguments.name == "folders" else read_feed)(
        spark, arguments.folder
    )
    if arguments.every:
        job.start(stream, processingTime=arguments.every)
        spark.streams.awaitAnyTermination()
    elif arguments.finish:
        job.finish(stream)
    else:
        job.catch_up(stream)


def _build_parser() -> ArgumentParser:
    output, time_zone, results = (ArgumentParser(add_help=False) for _ in range(3))
    time_zone.add_argument(
        "--time-zone",
        default=DEFAULT_RULES.time_zone,
        help="of the trackers, as a name or an offset",
    )
    matching = ArgumentParser(add_help=False, parents=[time_zone])
    output.add_argument("--output", required=True, help="folder for the job's tables")
    source = matching.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data-dir", help="folder with bus_stops.parquet and bus_fleet.parquet"
    )
    source.add_argument(
        "--network-model", help="folder that the build-network command has filled"
    )
    source.add_argument(
        "--database",
        type=Path,
        help="JSON file with a database's url, properties and table names",
    )
    matching.add_argument(
        "--delay-factor", type=float, default=DEFAULT_RULES.delay_factor
    )
    matching.add_argument(
        "--cell-size", type=float, default=DEFAULT_RULES.cell_size_m, help="in metres"
    )
    matching.add_argument(
        "--keep-open",
        action="store_true",
        help="also match each session's unfinished last trip",
    )
    results.add_argument(
        "--text",
        help="folder that gets the two tables as CSV, instead of the database or --output",
    )

    parser = ArgumentParser(
        prog="stopwise", description="Bus service analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the archive queries.")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    query = add_command("query", _query)
    query.add_argument("name", choices=get_archive_queries(), metavar="name")
    query.add_argument("data_dir", help="folder with the archive's Parquet tables")
    query.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    add_command("ingest", _ingest, time_zone, output).add_argument("folder")
    add_command("archive", _archive, output).add_argument("folder")
    daily = add_command("daily", _daily, matching, output, results)
    daily.add_argument("folder")
    daily.add_argument(
        "--append",
        action="store_true",
        help="add to the database's own tables, which have no file_day",
    )
    add_command("backfill", _backfill, matching, output, results).add_argument("folder")
    add_command("restate", _restate, matching, output).add_argument("folder")
    add_command("build-network", _build_network, matching, output)
    add_command("assignments", _assignments, output).add_argument("folder")
    add_command("delivery", _delivery, output).add_argument("folder")
    feed = add_command("gtfs", _gtfs, output)
    feed.add_argument("folder")
    feed.add_argument("--agency-name", default=gtfs.Agency.name)
    feed.add_argument("--agency-url", default=gtfs.Agency.url)
    feed.add_argument("--zip", help="new zip file that journey planners can load")
    stream = add_command("stream", _stream, matching, output)
    stream.add_argument("name", choices=_STREAM_JOBS)
    stream.add_argument("folder")
    trigger = stream.add_mutually_exclusive_group()
    trigger.add_argument(
        "--every",
        help="batch interval such as '1 minute'; without it, catch up and stop",
    )
    trigger.add_argument(
        "--finish",
        action="store_true",
        help="the feed has ended for good, so close what is open",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, function in get_archive_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession()
    if not spark:
        spark = session_builder().getOrCreate()
        apply_defaults(spark)
    try:
        arguments.run(spark, arguments)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))

"""The command line. Settings and search filters become options by their names, so the two cannot drift apart."""

import inspect
import logging
import os
import typing
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import MISSING, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import landing, rail, transport
from milepost.jobs.staging import ArchiveStaging, FeedStaging
from milepost.plans import catalog, journeys, rail_search, transport_search
from milepost.plans.countries import clean_countries
from milepost.queries.index import all_queries
from milepost.session import build_session
from milepost.settings import (
    CatalogPicks,
    FeedChoice,
    JourneyRules,
    RailSettings,
    TransportSettings,
)
from milepost.sinks.database import Database
from milepost.sources.files import list_files
from milepost.sources.lists import split_entries
from milepost.sources.tables import Tables
from milepost.streaming import aggregates
from milepost.streaming.archives import ArchiveIntake
from milepost.streaming.feeds import FeedStream

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]

SEARCHES = {
    "trips": transport_search.search_trips,
    "trajets": transport_search.search_trajets,
    "stations": transport_search.search_stations,
    "vehicles": transport_search.search_vehicles,
    "countries": transport_search.list_countries,
    "operators": transport_search.list_operators,
    "coverage": transport_search.coverage,
    "coverage-stats": transport_search.coverage_stats,
    "totals": transport_search.totals,
    "rail-trips": rail_search.search_trips,
    "rail-itineraries": rail_search.itineraries,
    "rail-stations": rail_search.search_stations,
    "rail-operators": rail_search.list_operators,
    "rail-countries": rail_search.list_countries,
    "rail-coverage": rail_search.coverage,
    "rail-coverage-stats": rail_search.coverage_stats,
}
STREAMED_TABLES = {
    "feeds": "feeds",
    "archives": "source_files",
    "trip-endpoints": "gtfs_stop_times",
    "flight-emissions": "flights",
    "air-links": "flights",
}


def _add_option(
    parser: ArgumentParser,
    name: str,
    annotation: object,
    default: object,
    description: str | None,
) -> None:
    kind = next(
        (choice for choice in typing.get_args(annotation) if choice is not type(None)),
        annotation,
    )
    if typing.get_origin(annotation) is tuple:
        reading = {"nargs": "*"}
    else:
        reading = {"action": BooleanOptionalAction} if kind is bool else {"type": kind}
    presence = {"required": True} if default is MISSING else {"default": default}
    parser.add_argument(
        f"--{name.replace('_', '-')}", help=description, **reading, **presence
    )


def _build_settings[Settings](kind: type[Settings], args: Namespace) -> Settings:
    values = {setting.name: getattr(args, setting.name) for setting in fields(kind)}
    return kind(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
    )


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    password = os.environ[args.password_variable] if args.password_variable else None
    given = {"user": args.user, "password": password, "driver": args.jdbc_class}
    properties = {name: value for name, value in given.items() if value is not None}
    return Database(
        spark, args.jdbc_url, properties, args.schema, args.connections, args.batch_size
    )


def _transport(spark: SparkSession, args: Namespace) -> None:
    """Build the trains-and-planes mart from a folder of tables."""
    run = _build_settings(transport.TransportRun, args)
    settings = _build_settings(TransportSettings, args)
    transport.load_from_tables(Tables(spark, args.data), run, settings)


def _transport_lists(spark: SparkSession, args: Namespace) -> None:
    """Build the trains-and-planes mart from the feeds that input lists, ignore lists and the catalogue choose."""
    kinds = (transport.TransportRun, TransportSettings, CatalogPicks)
    transport.load_from_lists(
        Tables(spark, args.data), *(_build_settings(kind, args) for kind in kinds)
    )


def _transport_files(spark: SparkSession, args: Namespace) -> None:
    """Build the trains-and-planes mart from archives, workbooks, unpacked feeds and flight files at any depth."""
    paths = dict(
        split_entries(spark.createDataFrame(zip(args.inputs), "line string")).collect()
    )
    run = _build_settings(transport.TransportRun, args)
    settings = _build_settings(TransportSettings, args)
    transport.load_from_paths(
        spark,
        paths,
        run,
        settings,
        Tables(spark, args.data).airports if args.data else None,
    )


def _transport_restore(spark: SparkSession, args: Namespace) -> None:
    """Build the trains-and-planes mart from snapshots alone."""
    run = _build_settings(transport.TransportRun, args)
    settings = _build_settings(TransportSettings, args)
    transport.load_from_snapshots(spark, args.snapshots, run, settings)


def _transport_database(spark: SparkSession, args: Namespace) -> None:
    """Copy a published trains-and-planes mart into a relational database."""
    transport.load_database(
        transport.read_mart(spark, args.mart_folder), _build_database(spark, args)
    )


def _rail(spark: SparkSession, args: Namespace) -> None:
    """Build the rail mart from a folder of tables."""
    tables = Tables(spark, args.data)
    rail.load_mart(
        tables.timetable,
        rail.RailLists.of(tables),
        _build_settings(rail.RailRun, args),
        _build_settings(RailSettings, args),
    )
    if args.trip_stops:
        rail.load_trip_stops(tables.timetable, tables.country_list, args.mart_folder)


def _rail_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the rail mart from all archives under a folder, unpacking only changed ones; lists the unreadable."""
    run = _build_settings(rail.RailRun, args)
    staging = ArchiveStaging(spark, run.staging(spark).folder.path)
    staging.stage_folder(args.archives, args.country)
    lists = rail.RailLists.of(Tables(spark, args.data or args.archives))
    rail.publish_segments(
        staging.segments(),
        staging.routes(),
        lists,
        run,
        _build_settings(RailSettings, args),
    )
    return staging.unreadable()


def _rail_database(spark: SparkSession, args: Namespace) -> None:
    """Build the rail mart with a relational database as staging area and target."""
    tables = Tables(spark, args.data)
    database = _build_database(spark, args)
    rail.load_database(
        tables.timetable,
        rail.RailLists.of(tables),
        database,
        _build_settings(RailSettings, args),
    )
    if args.trip_stops:
        rail.load_database_trip_stops(tables.timetable, tables.country_list, database)


def _stage_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage the rail segments of each source whose newest download is not staged yet."""
    tables = Tables(spark, args.data)
    return FeedStaging(spark, args.target).stage(
        tables.timetable, clean_countries(tables.country_list)
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land archives, workbooks, unpacked feeds and flight files as tables, each kind in a folder of its own."""
    files = list_files(spark, *args.inputs)
    landing.land_archives(files, f"{args.target}/timetables")
    landing.land_workbooks(files, f"{args.target}/workbooks")
    landing.land_feed_folders(files, f"{args.target}/feed_folders")
    landing.land_flight_lists(files, f"{args.target}/flight_lists")
    if args.data:
        landing.land_flight_tables(
            files, Tables(spark, args.data).airports, f"{args.target}/flight_tables"
        )


def _connections(spark: SparkSession, args: Namespace) -> None:
    """Replace the table of direct long-distance train connections, intermediate stops included."""
    transport.load_connections(
        Tables(spark, args.data).timetable,
        args.target,
        _build_settings(TransportSettings, args),
    )


def _arrivals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find how early trains reach each station from the busiest hub of a day."""
    return journeys.compute_earliest_arrivals(
        Tables(spark, args.data).timetable,
        args.day,
        _build_settings(JourneyRules, args),
    )


def _sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the feeds that a rail run should download."""
    tables = Tables(spark, args.data)
    return catalog.build_rail_sources(
        tables.feeds, tables.catalog, _build_settings(FeedChoice, args)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current from the files that arrive in an input table."""
    tables = Tables(spark, args.data)
    rows = tables.stream(STREAMED_TABLES[args.name], args.files_per_batch)
    streams = {
        "feeds": lambda: FeedStream(rows, args.data, args.target),
        "archives": lambda: ArchiveIntake(rows, args.target),
        "trip-endpoints": lambda: aggregates.trip_endpoints(rows, args.target),
        "flight-emissions": lambda: aggregates.flight_emissions(
            rows, tables.airports, args.target
        ),
        "air-links": lambda: aggregates.air_links(rows, tables.airports, args.target),
    }
    streams[args.name]().start(args.interval).awaitTermination()


def _get_filter_params(search: Callable) -> list[inspect.Parameter]:
    return [
        each
        for each in inspect.signature(search).parameters.values()
        if each.kind is each.KEYWORD_ONLY
    ]


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search or summarise a published mart."""
    search = SEARCHES[args.search]
    mart = (rail if args.search.startswith("rail-") else transport).read_mart(
        spark, args.mart_folder
    )
    derived = {
        "mart": lambda: mart,
        "facts": lambda: mart.owned_facts,
        "trip_stop": lambda: rail.read_trip_stops(spark, args.mart_folder),
    }
    filters = {
        each.name: getattr(args, each.name) for each in _get_filter_params(search)
    }
    subjects = (
        name for name in inspect.signature(search).parameters if name not in filters
    )
    return search(
        *(
            derived[name]() if name in derived else getattr(mart, name)
            for name in subjects
        ),
        **filters,
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    return all_queries()[args.name](spark, args.data)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="milepost",
        description="Long-distance train and flight analytics on Spark.",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: CommandHandler, *settings: type, data: bool = False, target: bool = False
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        if data:
            sub.add_argument("--data", required=True, help="folder of input tables")
        if target:
            sub.add_argument("--target", required=True, help="folder to write to")
        for setting in (setting for kind in settings for setting in fields(kind)):
            _add_option(
                sub,
                setting.name,
                setting.type,
                setting.default,
                setting.metadata.get("help"),
            )
        return sub

    transport_settings = (transport.TransportRun, TransportSettings)
    rail_settings = (rail.RailRun, RailSettings)
    command(_transport, *transport_settings, data=True)
    command(_transport_lists, *transport_settings, CatalogPicks, data=True)
    from_files = command(_transport_files, *transport_settings)
    land = command(_land, target=True)
    from_files.add_argument(
        "inputs", nargs="+", help="PATH or 'PATH|CC', with a country code"
    )
    from_files.set_defaults(read_workbooks=True)
    land.add_argument("inputs", nargs="+", help="files, or folders of them")
    for sub in (from_files, land):
        sub.add_argument(
            "--data",
            help="folder with the airport list, which Parquet files of flights need",
        )
    command(_transport_restore, *transport_settings).add_argument(
        "snapshots", nargs="+"
    )
    to_database = command(_transport_database)
    to_database.add_argument("--mart-folder", required=True)
    rail_mart = command(_rail, *rail_settings, data=True)
    rail_database = command(_rail_database, RailSettings, data=True)
    for sub in (rail_mart, rail_database):
        sub.add_argument(
            "--trip-stops", action="store_true", help="also load the table of all calls"
        )
    for sub in (to_database, rail_database):
        sub.add_argument("--jdbc-url", required=True)
        sub.add_argument(
            "--jdbc-class",
            help="class that implements JDBC for the database, if the URL doesn't tell",
        )
        sub.add_argument("--user")
        sub.add_argument(
            "--password-variable", help="environment variable that holds the password"
        )
        sub.add_argument("--schema", help="existing database schema for the tables")
        sub.add_argument(
            "--connections",
            type=int,
            default=Database.connections,
            help="tasks that write at once",
        )
        sub.add_argument(
            "--batch-size",
            type=int,
            default=Database.batch_size,
            help="rows per insert",
        )
    archives = command(_rail_archives, *rail_settings)
    archives.add_argument(
        "archives", help="folder of feed archives, or a single archive"
    )
    archives.add_argument(
        "--country", help="code of the country that the archives belong to"
    )
    archives.add_argument(
        "--data", help="folder with the country list and the night operators"
    )
    command(_stage_feeds, data=True, target=True)
    command(_connections, TransportSettings, data=True, target=True)
    command(_arrivals, JourneyRules, data=True).add_argument(
        "day", type=date.fromisoformat, help="YYYY-MM-DD"
    )
    command(_sources, FeedChoice, data=True)
    stream = command(_stream, data=True, target=True)
    stream.add_argument("name", choices=STREAMED_TABLES)
    stream.add_argument(
        "--interval", help="keep running, with a batch every '5 minutes' or so"
    )
    stream.add_argument("--files-per-batch", type=int)
    searches = command(_search).add_subparsers(
        dest="search", required=True, metavar="search"
    )
    for name, search in SEARCHES.items():
        sub = searches.add_parser(name, help=inspect.getdoc(search).splitlines()[0])
        sub.add_argument("--mart-folder", required=True)
        for each in _get_filter_params(search):
            _add_option(sub, each.name, each.annotation, each.default, None)
    command(_query, data=True).add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, on the given session or a new one."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    result = args.run(spark or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=40)

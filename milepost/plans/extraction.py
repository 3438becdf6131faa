"""Extract trips from each input type into a common schema, with source metadata."""

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import ends_with
from milepost.operators.lineage import run_concurrently
from milepost.plans import quality
from milepost.plans.flights import build_flight_trips_from_records
from milepost.plans.transport_trips import (
    normalize_flight_trips,
    normalize_timetable_trips,
    extract_flight_trips,
    build_timetable_trips,
)
from milepost.settings import TransportSettings
from milepost.sources.archives import unpack
from milepost.sources.columns import empty_dataframe
from milepost.sources.feed_folders import (
    find_feed_folders,
    is_feed_member,
    read_feed_folders,
)
from milepost.sources.files import get_latest_files, declared_country
from milepost.sources.flight_files import read_flight_lists, read_flight_tables
from milepost.sources.gtfs import FEEDS_SCHEMA, REQUIRED_TABLES, Timetable, member_name
from milepost.sources.triage import get_unusable_files
from milepost.sources.unpack_tasks import (
    CSV,
    PARQUET,
    WORKBOOK,
    ZIP,
    make_format_detector,
)


@dataclass(frozen=True)
class Extract:
    """Extraction result: unfiltered ``trips``, candidate ``sources``, the ``feeds`` among them, and those ``skipped``."""

    trips: DataFrame
    sources: DataFrame
    feeds: DataFrame
    skipped: DataFrame

    def __add__(self, other: "Extract") -> "Extract":
        pairs = (
            (getattr(self, field.name), getattr(other, field.name))
            for field in fields(self)
        )
        return Extract(
            *(
                left.unionByName(right, allowMissingColumns=True)
                for left, right in pairs
            )
        )


def extract_from_timetable(
    timetable: Timetable, settings: TransportSettings = TransportSettings()
) -> Extract:
    """Extract trips from GTFS feeds, skipping feeds that lack routes, trips, stop times or stops."""
    required_tables = {
        member_name(table): getattr(timetable, table) for table in REQUIRED_TABLES
    }
    skipped = quality.find_incomplete_feeds(
        timetable.feeds, required_tables
    ).selectExpr(
        "string(feed_id) AS source", "url", "'incomplete' AS verdict", "missing"
    )
    trips = normalize_timetable_trips(build_timetable_trips(timetable, settings))
    return Extract(
        trips, quality.build_feed_sources(timetable.feeds), timetable.feeds, skipped
    )


def extract_from_flights(
    flights: DataFrame,
    airports: DataFrame,
    settings: TransportSettings = TransportSettings(),
) -> Extract:
    """Extract trips from a flight table with departure and arrival airport codes."""
    spark = flights.sparkSession
    skipped = empty_dataframe(
        spark, "source string, url string, verdict string, missing string"
    )
    trips = extract_flight_trips(flights, airports, settings)
    return Extract(
        trips,
        quality.build_flight_source(spark),
        empty_dataframe(spark, FEEDS_SCHEMA),
        skipped,
    )


def _build_extract(
    files: DataFrame, inspected_files: DataFrame, trips: DataFrame, feeds: DataFrame
) -> Extract:
    """Build an ``Extract`` with ``files`` as its sources, reporting unusable ``inspected_files`` as skipped."""
    source_columns = (
        F.col("file_id").cast("string").alias("source"),
        F.col("path").alias("url"),
    )
    skipped = get_unusable_files(inspected_files).select(
        *source_columns, "verdict", "missing"
    )
    return Extract(
        trips, files.select(*source_columns, declared_country(files)), feeds, skipped
    )


def _extract_from_downloads(
    files: DataFrame, settings: TransportSettings, extra_feeds: Timetable | None = None
) -> Extract:
    format_detector = (
        make_format_detector(ZIP, CSV, WORKBOOK)
        if settings.read_workbooks
        else make_format_detector(ZIP, CSV)
    )
    unpacked, (flights, _) = run_concurrently(
        files.sparkSession,
        lambda: unpack(files, REQUIRED_TABLES, format_detector),
        lambda: read_flight_lists(
            files, settings.default_flight_country, make_format_detector(CSV)
        ),
    )
    timetable = (
        unpacked.as_timetable()
        if extra_feeds is None
        else unpacked.as_timetable() + extra_feeds
    )
    trips = normalize_timetable_trips(
        build_timetable_trips(timetable, settings)
    ).unionByName(
        normalize_flight_trips(flights, F.col("file_id"), F.lit(None)),
        allowMissingColumns=True,
    )
    return _build_extract(files, unpacked.files, trips, timetable.feeds)


def extract_from_files(
    files: DataFrame, settings: TransportSettings = TransportSettings()
) -> Extract:
    """Extract trips from the latest raw download of each path, with no fallback to older downloads.

    Files that are neither a complete feed nor a flight list with coordinates are skipped.
    """
    return _extract_from_downloads(get_latest_files(files), settings)


def _extract_from_flight_tables(
    files: DataFrame, airports: DataFrame, settings: TransportSettings
) -> Extract:
    records, inspected_files = read_flight_tables(files)
    trips = normalize_flight_trips(
        build_flight_trips_from_records(records, airports, settings),
        F.col("file_id"),
        F.lit(None),
    )
    return _build_extract(
        files.limit(0),
        inspected_files,
        trips,
        empty_dataframe(files.sparkSession, FEEDS_SCHEMA),
    )


def extract_from_folder_tree(
    files: DataFrame,
    airports: DataFrame | None,
    settings: TransportSettings = TransportSettings(),
) -> Extract:
    """Extract trips like ``extract_from_files``, also reading unpacked feeds and Parquet flight tables.

    Flight tables are read only if ``airports`` is given. All feeds share one query plan, regardless of format.
    """
    latest_files = get_latest_files(files)
    folders = find_feed_folders(latest_files)
    extract = _extract_from_downloads(
        latest_files.filter(~is_feed_member()),
        settings,
        read_feed_folders(latest_files, folders, REQUIRED_TABLES),
    )
    incomplete = folders.filter("missing IS NOT NULL").selectExpr(
        "string(feed_id)", "url", "'incomplete'", "missing"
    )
    sources = extract.sources.union(quality.build_feed_sources(folders))
    skipped = extract.skipped.union(incomplete)
    if airports is None:
        return replace(extract, sources=sources, skipped=skipped)
    extract = replace(
        extract,
        sources=sources,
        skipped=skipped.filter(~ends_with("url", f".{PARQUET}")),
    )
    return extract + _extract_from_flight_tables(latest_files, airports, settings)

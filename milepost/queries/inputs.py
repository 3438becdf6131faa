"""Queries over raw downloads, input lists and the feed catalog."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import landing
from milepost.jobs.ignore_list import IgnoreList
from milepost.operators.lineage import create_scratch_folder
from milepost.plans import catalog
from milepost.plans.transport_trips import (
    normalize_timetable_trips,
    filter_long_trips,
    build_timetable_trips,
)
from milepost.sources import archives, lists
from milepost.sources.tables import Tables
from milepost.sources.triage import triage


def input_file_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each download as a usable feed, a flight list or a file to skip, with the reason."""
    return triage(Tables(spark, data_dir).files("input")).select(
        "file_id", "path", "size_bytes", "verdict", "missing"
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timetable files in each archive, with their headers and record counts."""
    return archives.list_members(Tables(spark, data_dir).files("input"))


def archive_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stops from all archives into a common schema."""
    return archives.unpack(Tables(spark, data_dir).files("input"), ["stops"]).tables[
        "stops"
    ]


def archive_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archives into six landing tables and return the written stop times."""
    files = Tables(spark, data_dir).files("input")
    return landing.land_archives(files, create_scratch_folder(spark, "landing")).read(
        "stop_times"
    )


def workbook_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered night-train workbooks into four landing tables and return the written stop times."""
    files = Tables(spark, data_dir).deliveries
    return landing.land_workbooks(files, create_scratch_folder(spark, "landing")).read(
        "stop_times"
    )


def feed_folders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unpacked feeds from the delivery folders into four landing tables and return the written stops."""
    files = Tables(spark, data_dir).deliveries
    return landing.land_feed_folders(
        files, create_scratch_folder(spark, "landing")
    ).read("stops")


def flight_csv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flights from all CSV files, mapping publisher-specific column names to a common schema."""
    files = Tables(spark, data_dir).files("input")
    return landing.land_flight_lists(
        files, create_scratch_folder(spark, "landing")
    ).read("flights")


def flight_parquet_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load commercial European flights from the delivered Parquet files, reading each with its own schema."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "landing")
    return landing.land_flight_tables(tables.deliveries, tables.airports, folder).read(
        "flights"
    )


def night_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the agencies from all night-train operator lists."""
    return lists.read_night_operators(Tables(spark, data_dir).files("night_operators"))


def input_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed input URLs in order with their countries, excluding ignored URLs."""
    tables = Tables(spark, data_dir)
    entries = lists.read_input_lists(tables.files("input_list"))
    return catalog.manifest(
        entries, lists.read_ignore_lists(tables.files("ignore_list")), tables.catalog
    )


def ignore_list_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ignore list, adding feeds that have no long-distance trips."""
    tables = Tables(spark, data_dir)
    urls_without_trips = catalog.find_urls_without_trips(
        tables.feeds,
        filter_long_trips(
            normalize_timetable_trips(build_timetable_trips(tables.timetable))
        ),
    )
    ignored_urls = lists.read_ignore_lists(tables.files("ignore_list"))
    return IgnoreList(spark, create_scratch_folder(spark, "ignore-list")).update(
        urls_without_trips, ignored_urls
    )


def catalog_url_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from feed URL or file name to country."""
    return catalog.build_url_country_lookup(Tables(spark, data_dir).catalog)


def catalog_top_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the active feed most likely to contain rail data for each target country."""
    return catalog.select_top_feeds(Tables(spark, data_dir).catalog)


def catalog_first_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first three likely timetable feeds for each target country."""
    return catalog.select_first_feeds(Tables(spark, data_dir).catalog)


def rail_source_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sources for a rail run: configured feeds, then selected catalog feeds, up to the feed limit."""
    tables = Tables(spark, data_dir)
    return catalog.build_rail_sources(tables.feeds, tables.catalog)

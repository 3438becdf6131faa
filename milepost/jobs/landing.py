"""Ingest raw feeds and flight files into landing tables and report skipped inputs."""

import logging

from pyspark.sql import DataFrame

from milepost.operators.joins import lookup_join, bloom_lookup_join
from milepost.operators.lineage import scratch_table
from milepost.plans.flights import build_flight_trips_from_records
from milepost.settings import TransportSettings
from milepost.sinks.store import TableStore
from milepost.sources.archives import unpack
from milepost.sources.feed_folders import find_feed_folders, read_feed_folders
from milepost.sources.files import get_latest_files
from milepost.sources.flight_files import read_flight_lists, read_flight_tables
from milepost.sources.gtfs import GTFS_COLUMNS, REQUIRED_TABLES
from milepost.sources.triage import get_unusable_files
from milepost.sources.unpack_tasks import WORKBOOK, make_format_detector

log = logging.getLogger(__name__)


def _publish(
    folder: str, tables: dict[str, DataFrame], skipped_df: DataFrame
) -> TableStore:
    store = TableStore(skipped_df.sparkSession, folder)
    load = store.replace({**tables, "skipped": skipped_df})
    log.info("skipped inputs are listed in %s", store.path("skipped", load))
    return store


def land_archives(files_df: DataFrame, folder: str) -> TableStore:
    """Overwrite the six timetable tables in ``folder`` with the raw values from all readable archives.

    A table missing from every archive is written empty. All other files are listed in the ``skipped`` table.
    """
    unpacked = unpack(files_df)
    return _publish(folder, unpacked.tables, unpacked.unreadable())


def land_workbooks(files_df: DataFrame, folder: str) -> TableStore:
    """Overwrite the four required timetable tables in ``folder`` from the latest workbooks that have all four sheets.

    Workbooks are detected by content, regardless of file name. ``skipped`` lists unreadable and incomplete workbooks.
    """
    unpacked = unpack(
        get_latest_files(files_df), REQUIRED_TABLES, make_format_detector(WORKBOOK)
    )
    skipped_df = scratch_table(
        get_unusable_files(unpacked.files.filter("packing IS NOT NULL"))
    )
    tables = {
        name: bloom_lookup_join(
            unpacked.tables[name], skipped_df, ["file_id"], "left_anti"
        )
        for name in REQUIRED_TABLES
    }
    return _publish(folder, tables, skipped_df)


def land_feed_folders(files_df: DataFrame, folder: str) -> TableStore:
    """Overwrite the four required timetable tables in ``folder`` from the latest files of all complete extracted feeds.

    Each row records its feed's path in the ``folder`` column. ``skipped`` lists folders missing some required files.
    """
    latest_files_df = get_latest_files(files_df)
    feed_folders_df = find_feed_folders(latest_files_df)
    timetable = read_feed_folders(latest_files_df, feed_folders_df, REQUIRED_TABLES)
    folder_lookup_df = timetable.feeds.selectExpr("feed_id", "url AS folder")
    tables = {
        name: lookup_join(
            getattr(timetable, name), folder_lookup_df, ["feed_id"], "inner"
        ).select("folder", *GTFS_COLUMNS[name])
        for name in REQUIRED_TABLES
    }
    return _publish(
        folder,
        tables,
        feed_folders_df.filter("missing IS NOT NULL").selectExpr(
            "url AS folder", "missing"
        ),
    )


def land_flight_lists(
    files_df: DataFrame, folder: str, default_country: str | None = None
) -> TableStore:
    """Overwrite the ``flights`` table in ``folder`` with the records from all CSV files, using a common schema.

    ``skipped`` lists files that are missing a coordinate column.
    """
    flights_df, file_status_df = read_flight_lists(files_df, default_country)
    return _publish(folder, {"flights": flights_df}, get_unusable_files(file_status_df))


def land_flight_tables(
    files_df: DataFrame,
    airports_df: DataFrame,
    folder: str,
    settings: TransportSettings = TransportSettings(),
) -> TableStore:
    """Overwrite the ``flights`` table in ``folder`` with the trips from the latest Parquet flight files.

    ``skipped`` lists files that are unreadable or do not specify both departure and arrival airports.
    """
    records_df, file_status_df = read_flight_tables(get_latest_files(files_df))
    return _publish(
        folder,
        {"flights": build_flight_trips_from_records(records_df, airports_df, settings)},
        get_unusable_files(file_status_df),
    )

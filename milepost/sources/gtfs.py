"""GTFS timetable tables. Each table is the union of one GTFS file across all feeds."""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Columns read from each GTFS file. Column order sets the tie-break order for rows with duplicate IDs.
GTFS_COLUMNS = {
    "routes": (
        "route_id",
        "route_type",
        "route_short_name",
        "route_long_name",
        "route_desc",
        "distance",
        "emissions",
    ),
    "trips": (
        "trip_id",
        "route_id",
        "service_id",
        "trip_short_name",
        "distance",
        "emissions",
    ),
    "stop_times": (
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
    ),
    "stops": (
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "stop_country",
        "parent_station",
        "location_type",
    ),
    "calendar": ("service_id", *WEEKDAYS, "start_date", "end_date"),
    "calendar_dates": ("service_id", "date", "exception_type"),
}
REQUIRED_TABLES = ("routes", "stop_times", "stops", "trips")

FEEDS_SCHEMA = "feed_id bigint, url string, operator string, country string, file_type string, fetched_at timestamp"


def member_name(table: str) -> str:
    """Return the file name of a GTFS table within a feed."""
    return f"{table}.txt"


def gtfs_schema(table: str) -> str:
    """Return the DDL schema of a GTFS table: ``feed_id`` followed by string columns."""
    return ", ".join(
        ["feed_id bigint", *(f"{name} string" for name in GTFS_COLUMNS[table])]
    )


@dataclass(frozen=True)
class Timetable:
    """Raw GTFS tables for any number of feeds, with one row per download in ``feeds``.

    GTFS string IDs are scoped to their ``feed_id``.
    """

    feeds: DataFrame
    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    stops: DataFrame
    calendar: DataFrame
    calendar_dates: DataFrame

    def __add__(self, other: "Timetable") -> "Timetable":
        names = (table.name for table in fields(self))
        return Timetable(
            *(getattr(self, name).unionByName(getattr(other, name)) for name in names)
        )

    def with_feeds(self, feeds: DataFrame) -> "Timetable":
        """Return a copy with ``feeds`` replaced. Extraction skips feeds that are not listed."""
        return replace(self, feeds=feeds)

    def only(self, feed_ids: Sequence[int]) -> "Timetable":
        """Filter all tables to ``feed_ids``, using a predicate that is pushed down to the scans."""
        predicate = (
            f"feed_id IN ({', '.join(map(str, feed_ids))})" if feed_ids else "false"
        )
        return Timetable(
            *(getattr(self, table.name).filter(predicate) for table in fields(self))
        )

"""Extract and validate rail segments, with one origin-to-destination row per trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import is_night_time
from milepost.functions.geo import trip_distance_km
from milepost.functions.services import crosses_border, in_ranges
from milepost.functions.text import integer, title_case, trim_to_null
from milepost.operators.joins import (
    ENDPOINTS,
    endpoint_columns,
    lookup_join,
    join_endpoints,
    maybe_matching,
)
from milepost.operators.lineage import scratch_table, scratch_tables
from milepost.operators.partitioning import (
    repartition_by_keys,
    with_join_hint,
    partition_count_for_table,
)
from milepost.operators.selection import first_per_group
from milepost.plans.calendars import SERVICE_KEY, get_service_dates
from milepost.plans.calls import TRIP_KEY, trip_endpoints
from milepost.plans.countries import normalize_country_column
from milepost.plans.feeds import filter_feeds_with_rows, deduplicate_by_id
from milepost.plans.stops import get_located_stops
from milepost.settings import RailSettings
from milepost.sources.gtfs import Timetable

_ROUTE_KEY = ["feed_id", "route_id"]
_ENDPOINT_TYPES = {
    "stop_id": "string",
    "time": "string",
    "station": "string",
    "lat": "double",
    "lon": "double",
}
_SEGMENT_TYPES = {
    "feed_id": "bigint",
    **dict.fromkeys(("trip_id", "country", "operator", "route_id"), "string"),
    "route_type": "int",
    **{
        f"{endpoint}_{field}": dtype
        for endpoint in ENDPOINTS
        for field, dtype in _ENDPOINT_TYPES.items()
    },
    "is_cross_border": "boolean",
    "service_date": "date",
}
SEGMENT_COLUMNS = tuple(_SEGMENT_TYPES)
SEGMENTS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _SEGMENT_TYPES.items())


def extract_segments(
    timetable: Timetable,
    countries: DataFrame | None = None,
    settings: RailSettings = RailSettings(),
) -> DataFrame:
    """Return one row per trip that has stop times, with its endpoints, cross-border flag and service date.

    Stops without valid coordinates are treated as unknown, and feeds with no valid stops produce no rows.
    ``countries`` (see ``clean_countries``) maps feed countries to country codes. If ``settings`` specifies route
    types, trips are filtered first, and the stop times of excluded trips are dropped during the scan.
    """
    station = title_case("stop_name").alias("station")
    border_country = F.upper("own_country").alias("side")
    stops = get_located_stops(
        timetable.stops, tasks=partition_count_for_table(timetable.stops)
    )
    stops = stops.select("feed_id", "stop_id", station, "lat", "lon", border_country)
    routes = deduplicate_by_id(timetable.routes, "route_id", through="route_type")
    routes = with_join_hint(
        routes.withColumn("route_type", integer("route_type")), timetable.routes
    )
    calendars = (timetable.calendar, timetable.calendar_dates)
    trips = deduplicate_by_id(
        timetable.trips,
        "trip_id",
        through="service_id",
        tasks=partition_count_for_table(timetable.trips),
    )
    trips = lookup_join(trips, routes, _ROUTE_KEY)
    trips = filter_by_route_type(trips, timetable.routes, settings)
    trips = lookup_join(
        trips, with_join_hint(get_service_dates(*calendars), *calendars), SERVICE_KEY
    )
    trips, stops = scratch_tables(
        trips.select(*TRIP_KEY, "route_id", "route_type", "service_date"), stops
    )

    stop_times = (
        maybe_matching(timetable.stop_times, trips, TRIP_KEY)
        if settings.route_types
        else timetable.stop_times
    )
    trips = join_endpoints(
        trips.join(trip_endpoints(stop_times), TRIP_KEY),
        stops,
        ["stop_id"],
        ["feed_id"],
    )
    feeds = filter_feeds_with_rows(timetable.feeds, stops).select(
        "feed_id", "country", "operator"
    )
    # Normalize countries per feed to avoid skew: joining trips on country can send a whole country to one task.
    feeds = scratch_table(normalize_country_column(feeds, "country", countries))
    trips = lookup_join(
        trips, with_join_hint(feeds, timetable.feeds), ["feed_id"], "inner"
    )
    return trips.withColumn(
        "is_cross_border", crosses_border(*endpoint_columns("side"))
    ).select(*SEGMENT_COLUMNS)


def filter_by_route_type(
    segments: DataFrame, routes: DataFrame, settings: RailSettings
) -> DataFrame:
    """Keep segments whose route exists and has a configured type. Feeds without a routes file are not filtered."""
    if not settings.route_types.strip():
        return segments
    route_keys = routes.select(*_ROUTE_KEY).distinct()
    flagged = lookup_join(
        segments, route_keys.withColumn("is_listed", F.lit(True)), _ROUTE_KEY
    )
    # Avoid shuffling by feed, which would skew all segments of a national feed into one task.
    feeds_with_routes = scratch_table(
        routes.select("feed_id").distinct().withColumn("has_routes", F.lit(True))
    )
    flagged = lookup_join(
        flagged, with_join_hint(feeds_with_routes, feeds_with_routes), ["feed_id"]
    )
    is_allowed_type = F.coalesce(
        in_ranges("route_type", settings.route_types),
        F.lit(settings.keep_unknown_route_type),
    )
    return flagged.filter(
        F.isnull("has_routes") | (F.col("is_listed") & is_allowed_type)
    ).select(*segments.columns)


def deduplicate_segments(segments: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deduplicate trips across feeds, keeping the lowest feed ID. Fill null departure times with the arrival time."""
    # A trip has at most one row per feed, so sorting these wide rows before the shuffle would barely reduce its size.
    dedup_key = ["trip_id", *endpoint_columns("stop_id"), "service_date"]
    deduplicated = first_per_group(
        repartition_by_keys(segments, dedup_key, tasks), dedup_key, ["feed_id"]
    )
    return deduplicated.withColumn(
        "departure_time", F.coalesce(*endpoint_columns("time"))
    )


def _all_present(*fields: str) -> Column:
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in endpoint_columns(*fields))
    )


def has_required_fields(settings: RailSettings) -> Column:
    """Return whether a segment has both stop IDs and, if ``settings.require_times`` is set, both times."""
    return (
        _all_present("stop_id", "time")
        if settings.require_times
        else _all_present("stop_id")
    )


def has_endpoint_coordinates() -> Column:
    """Return whether both endpoints of a segment have coordinates."""
    return _all_present("lat", "lon")


def track_km(settings: RailSettings) -> Column:
    """Estimate the track length between the endpoints, rounded to whole kilometres."""
    return F.round(trip_distance_km() * settings.detour_factor).cast("int")


def circular_reason() -> Column:
    """Return why a segment is circular (``same_stop``, ``same_name`` or ``same_point``), or null if it is not."""
    return (
        F.when(F.trim("departure_stop_id") == F.trim("arrival_stop_id"), "same_stop")
        .when(
            F.lower(trim_to_null("departure_station"))
            == F.lower(trim_to_null("arrival_station")),
            "same_name",
        )
        .when(
            F.expr("departure_lat = arrival_lat AND departure_lon = arrival_lon"),
            "same_point",
        )
    )


def filter_valid_segments(
    segments: DataFrame,
    settings: RailSettings = RailSettings(),
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate segments, drop those that fail validation and add ``is_night``.

    ``tasks`` is the partition count for the deduplication sort. Use ``partition_count_for_table`` on the segments
    if they are materialized, or on their source trips otherwise.
    """
    if settings.drop_unlocated_first:
        segments = segments.filter(has_endpoint_coordinates())
    valid_segments = deduplicate_segments(segments, tasks).filter(
        has_required_fields(settings) & has_endpoint_coordinates()
    )
    if settings.drop_circular:
        valid_segments = valid_segments.filter(circular_reason().isNull())
    is_night_route = F.coalesce(
        in_ranges("route_type", settings.night_route_types), F.lit(False)
    )
    return valid_segments.withColumn(
        "is_night",
        (
            is_night_route | is_night_time("departure_time")
            if settings.night_by_time
            else is_night_route
        ),
    )


def find_circular_segments(valid_segments: DataFrame) -> DataFrame:
    """Return the valid segments whose origin and destination match, with a ``reason`` column."""
    return valid_segments.select(
        *TRIP_KEY, circular_reason().alias("reason"), *endpoint_columns("stop_id")
    ).filter("reason IS NOT NULL")

"""Extract train and flight trips, estimate distance and CO2, and filter by trip length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import services
from milepost.functions.geo import has_valid_endpoints, trip_distance_km
from milepost.functions.services import PLANE, SLEEPER_ROUTE_TYPE, TRAIN
from milepost.functions.text import integer, number, trim_to_null
from milepost.operators.joins import (
    endpoint_columns,
    lookup_join,
    join_endpoints,
    maybe_matching,
)
from milepost.operators.lineage import scratch_tables
from milepost.plans.calls import TRIP_KEY, end_stops, trip_endpoints
from milepost.plans.feeds import filter_feeds_with_rows, deduplicate_by_id
from milepost.plans.flights import ENDPOINT_FIELDS, build_flight_trips
from milepost.plans.stops import resolve_stops
from milepost.settings import TransportSettings
from milepost.sources.gtfs import Timetable

FLIGHTS_SOURCE = "flights"
NIGHT_FILE_TYPE = "xlsx"
MAX_NAME_LENGTH = 256

VEHICLE_COLUMNS = ("transport_type", "specificite", "train_type")
METRIC_COLUMNS = ("is_night", "distance_km", "co2_kg")
TRIP_COLUMNS = (*VEHICLE_COLUMNS, *METRIC_COLUMNS, *endpoint_columns(*ENDPOINT_FIELDS))

_OPTIONAL_TYPES = {
    "specificite": "string",
    "train_type": "int",
    "is_night": "boolean",
    "distance_km": "double",
    "co2_kg": "double",
    **dict.fromkeys(endpoint_columns("stop_id", "station", "country"), "string"),
}


def is_train() -> Column:
    """Return whether a row's transport type is train."""
    return F.col("transport_type") == TRAIN


def classify_routes(
    routes: DataFrame, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Return train and air routes with their service class, night flag and publisher-reported metrics."""
    parsed_routes = deduplicate_by_id(routes, "route_id").withColumns(
        {
            "route_type": integer("route_type"),
            "label": F.concat_ws(
                " ", "route_short_name", "route_long_name", "route_desc"
            ),
        }
    )
    parsed_routes = parsed_routes.withColumn(
        "transport_type", services.transport_type("route_type", settings)
    )
    is_train_route = is_train()
    default_name = F.when(is_train_route, services.DEFAULT_TRAIN_NAME).otherwise(
        services.DEFAULT_PLANE_NAME
    )
    return parsed_routes.filter("transport_type IS NOT NULL").select(
        "feed_id",
        "route_id",
        "transport_type",
        F.when(is_train_route, F.col("route_type")).alias("train_type"),
        F.coalesce(
            F.when(is_train_route, services.service_class("label")),
            trim_to_null("label"),
            default_name,
        ).alias("specificite"),
        (
            is_train_route
            & (
                (F.col("route_type") == SLEEPER_ROUTE_TYPE)
                | services.hints_at_night("label")
            )
        ).alias("is_night"),
        number("distance").alias("distance_km"),
        number("emissions").alias("co2_kg"),
    )


def classify_trips(
    timetable: Timetable, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Return train and air trips with their service class, night flag and reported metrics.

    Only listed feeds that have stops are included. Feeds delivered as Excel workbooks contain only night trains.
    """
    parsed_trips = deduplicate_by_id(timetable.trips, "trip_id").select(
        *TRIP_KEY,
        "route_id",
        "service_id",
        services.hints_at_night("trip_short_name").alias("named_night"),
        number("distance").alias("own_km"),
        number("emissions").alias("own_co2"),
    )
    feeds = filter_feeds_with_rows(timetable.feeds, timetable.stops).select(
        "feed_id", (F.col("file_type") == NIGHT_FILE_TYPE).alias("night_feed")
    )
    trips_with_routes = lookup_join(
        parsed_trips,
        classify_routes(timetable.routes, settings),
        ["feed_id", "route_id"],
        "inner",
    )
    trips = lookup_join(trips_with_routes, feeds, ["feed_id"], "inner").withColumns(
        {
            "is_night": is_train() & F.expr("is_night OR named_night OR night_feed"),
            "distance_km": F.coalesce("own_km", "distance_km"),
            "co2_kg": F.coalesce("own_co2", "co2_kg"),
        }
    )
    return trips.select(*TRIP_KEY, *VEHICLE_COLUMNS, *METRIC_COLUMNS, "service_id")


def _get_timed_endpoints(stop_times: DataFrame) -> DataFrame:
    return trip_endpoints(stop_times).select(
        *TRIP_KEY, *endpoint_columns("stop_id", "time")
    )


def build_timetable_trips(
    timetable: Timetable,
    settings: TransportSettings = TransportSettings(),
    find_ends: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build one row per train or air trip, with its service class, night flag, reported metrics and endpoints.

    Stops are resolved once. Stop times of other modes and unlisted feeds are dropped during the scan.
    ``find_ends`` overrides how the first and last stops are found; any extra columns it returns are passed through.
    """
    stops = (
        resolve_stops(timetable.stops, timetable.feeds, settings)
        .drop("own_country")
        .toDF("feed_id", *ENDPOINT_FIELDS)
    )
    trips, stops = scratch_tables(classify_trips(timetable, settings), stops)
    find_ends = find_ends or (
        _get_timed_endpoints if settings.include_times else end_stops
    )
    endpoints = find_ends(maybe_matching(timetable.stop_times, trips, TRIP_KEY))
    extra_columns = [
        name for name in endpoints.columns if name not in (*TRIP_KEY, *TRIP_COLUMNS)
    ]
    trips_with_stops = join_endpoints(
        trips.join(endpoints, TRIP_KEY), stops, ["stop_id"], ["feed_id"]
    )
    return trips_with_stops.select(
        *TRIP_KEY, *TRIP_COLUMNS, *extra_columns, "service_id"
    )


def normalize_timetable_trips(trips: DataFrame) -> DataFrame:
    """Convert timetable trips to the common trip schema, using the feed ID as ``source``."""
    return (
        trips.withColumn("feed_id", F.col("feed_id").cast("string"))
        .withColumnRenamed("feed_id", "source")
        .drop("service_id")
    )


def normalize_flight_trips(
    flights: DataFrame, source: Column, trip_id: Column
) -> DataFrame:
    """Convert geolocated flights to the common trip schema. Flights report no metrics and are never night services."""
    labelled_flights = flights.withColumns(
        {"transport_type": F.lit(PLANE), "is_night": F.lit(False)}
    )
    return _add_missing_columns(labelled_flights).select(
        source.cast("string").alias("source"),
        trip_id.cast("string").alias("trip_id"),
        *TRIP_COLUMNS,
    )


def extract_flight_trips(
    flights: DataFrame,
    airports: DataFrame,
    settings: TransportSettings = TransportSettings(),
) -> DataFrame:
    """Extract trips from a flight table into the common trip schema."""
    return normalize_flight_trips(
        build_flight_trips(flights, airports, settings),
        F.lit(FLIGHTS_SOURCE),
        F.col("flight_id"),
    )


def extract_trips(
    timetable: Timetable,
    flights: DataFrame,
    airports: DataFrame,
    settings: TransportSettings = TransportSettings(),
) -> DataFrame:
    """Return the union of timetable and flight trips, before filtering by location or distance."""
    timetable_trips = normalize_timetable_trips(
        build_timetable_trips(timetable, settings)
    )
    return timetable_trips.unionByName(
        extract_flight_trips(flights, airports, settings), allowMissingColumns=True
    )


def _add_missing_columns(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in _OPTIONAL_TYPES.items()
            if name not in trips.columns
        }
    )


def fill_missing_metrics(
    trips: DataFrame, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Fill null distance and CO2 values with estimates, and add any missing optional columns."""
    estimated_km = trip_distance_km() * F.when(
        is_train(), settings.detour_factor
    ).otherwise(1.0)
    trips_with_distance = _add_missing_columns(trips).withColumns(
        {
            "distance_km": F.coalesce("distance_km", estimated_km),
            "is_night": F.coalesce("is_night", F.lit(False)),
        }
    )
    return trips_with_distance.withColumns(
        {
            "co2_kg": F.coalesce("co2_kg", services.estimated_co2_kg(settings)),
            "specificite": F.substring("specificite", 1, MAX_NAME_LENGTH),
        }
    )


def filter_long_trips(
    trips: DataFrame, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Keep trips with valid coordinates and a positive distance that meets the minimum, filling in distance and CO2."""
    distance_km = (
        trip_distance_km() if settings.min_on_great_circle else F.col("distance_km")
    )
    is_long_distance = (
        (distance_km >= settings.min_distance_km)
        & (distance_km > 0)
        & (F.col("distance_km") > 0)
    )
    return fill_missing_metrics(trips.filter(has_valid_endpoints()), settings).filter(
        is_long_distance
    )

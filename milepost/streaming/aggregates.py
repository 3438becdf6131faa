"""Streaming aggregations over stop times and flights.

No watermarks are set, so late records are never dropped. Results are independent of arrival order and batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import utc_day
from milepost.functions.geo import has_valid_endpoints, trip_distance_km
from milepost.functions.services import crosses_border
from milepost.operators.joins import endpoint_columns
from milepost.plans import calls
from milepost.plans.flights import join_airports, filter_flights
from milepost.settings import TransportSettings
from milepost.streaming.upserts import StoredAggregate


def trip_endpoints(stop_times: DataFrame, folder: str) -> StoredAggregate:
    """Track the first and last stop time of each trip. The state store holds two stop times per trip."""
    return StoredAggregate(calls.trip_endpoints(stop_times), calls.TRIP_KEY, folder)


def _filter_long_flights(
    flights: DataFrame, airports: DataFrame, settings: TransportSettings
) -> DataFrame:
    geocoded_flights = join_airports(flights, airports, settings).filter(
        has_valid_endpoints()
    )
    return geocoded_flights.withColumn("km", trip_distance_km()).filter(
        F.col("km") >= settings.min_distance_km
    )


def flight_emissions(
    flights: DataFrame,
    airports: DataFrame,
    folder: str,
    settings: TransportSettings = TransportSettings(),
) -> StoredAggregate:
    """Aggregate count, distance and CO2 of deduplicated long-distance flights by UTC day and departure country."""
    timestamped_flights = filter_flights(flights, settings).filter(
        "first_seen IS NOT NULL"
    )
    totals = (
        _filter_long_flights(timestamped_flights, airports, settings)
        .select(
            "flight_id",
            utc_day("first_seen").alias("day"),
            "departure_country",
            crosses_border(*endpoint_columns("country")).alias("crosses"),
            "km",
        )
        .dropDuplicates(["flight_id"])
        .groupBy("day", "departure_country")
        .agg(
            F.count("*").alias("flights"),
            F.count_if("crosses").alias("cross_border"),
            F.sum("km").alias("total_km"),
        )
    )
    return StoredAggregate(
        totals.withColumn("co2_kg", F.col("total_km") * settings.co2_air),
        ["day", "departure_country"],
        folder,
    )


def air_links(
    flights: DataFrame,
    airports: DataFrame,
    folder: str,
    settings: TransportSettings = TransportSettings(),
) -> StoredAggregate:
    """Aggregate long-distance flights by airline and undirected airport pair, with first and last flight times."""
    airport_columns = endpoint_columns("stop_id")
    links = (
        _filter_long_flights(filter_flights(flights, settings), airports, settings)
        .groupBy(
            "specificite",
            F.least(*airport_columns).alias("airport_a"),
            F.greatest(*airport_columns).alias("airport_b"),
        )
        .agg(
            F.min("km").alias("distance_km"),
            (F.min("km") * settings.co2_air).alias("co2_kg"),
            F.min("first_seen").alias("first_flown"),
            F.max("first_seen").alias("last_flown"),
        )
    )
    return StoredAggregate(links, ["specificite", "airport_a", "airport_b"], folder)

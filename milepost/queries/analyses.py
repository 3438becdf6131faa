"""Queries for transport mode comparisons, network metrics and model fitting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.services import TRAIN
from milepost.jobs.transport import load_connections
from milepost.operators.lineage import create_scratch_folder
from milepost.plans import comparison, detours, journeys, models, network, supply
from milepost.plans.transport_mart import build_mart
from milepost.plans.transport_search import filter_stations_by_mode
from milepost.plans.transport_trips import (
    is_train,
    filter_long_trips,
    extract_flight_trips,
)
from milepost.queries import rail, transport
from milepost.sources.tables import Tables

REPORT_YEAR = 2025
TRAVEL_DAY = date(2025, 3, 12)


def train_versus_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each air route with direct trains between the same areas, including potential CO2 savings."""
    tables = Tables(spark, data_dir)
    trains = filter_long_trips(
        transport.timetable_trips(spark, data_dir).filter(is_train())
    )
    return comparison.compare_trains_and_flights(
        trains, filter_long_trips(extract_flight_trips(tables.flights, tables.airports))
    )


def airport_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest long-distance train station to each airport."""
    stations = filter_stations_by_mode(
        build_mart(transport.transport_trips(spark, data_dir)), TRAIN
    )
    return comparison.find_nearest_stations(
        transport.airports_clean(spark, data_dir), stations
    )


def night_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day trains, night trains and flights by departure country."""
    return comparison.compare_night_and_day_trips(
        transport.transport_trips(spark, data_dir)
    )


def country_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate connections by country pair."""
    return comparison.aggregate_country_pair_flows(
        build_mart(transport.transport_trips(spark, data_dir))
    )


def distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trip distance percentiles for day trains, night trains and flights."""
    return comparison.estimate_distance_quantiles(
        transport.transport_trips(spark, data_dir)
    )


def daily_train_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scheduled long-distance trains by country for each day of ``REPORT_YEAR``."""
    return supply.compute_daily_supply(Tables(spark, data_dir).timetable, REPORT_YEAR)


def trip_path_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each train's path length through all its stops with the great-circle distance."""
    return detours.compute_path_detours(Tables(spark, data_dir).timetable)


def detour_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a detour factor for each train type from reported distances."""
    return detours.fit_detour_factors(transport.timetable_trips(spark, data_dir))


def rail_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the long-distance rail network."""
    return network.find_connected_components(rail.rail_links(spark, data_dir))


def rail_shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest distance and minimum number of legs from the best-connected hub to every station."""
    return network.compute_hub_distances(rail.rail_links(spark, data_dir))


def direct_train_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all direct long-distance train connections, including intermediate stops, and return the written rows."""
    return load_connections(
        Tables(spark, data_dir).timetable, create_scratch_folder(spark, "connections")
    )


def earliest_train_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's earliest arrival from the busiest hub on ``TRAVEL_DAY``, with cross-operator transfers."""
    return journeys.compute_earliest_arrivals(
        Tables(spark, data_dir).timetable, TRAVEL_DAY
    )


def route_mode_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each route is a train route, including routes with an unparseable type."""
    return models.predict_route_modes(Tables(spark, data_dir).timetable)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each long-distance train trip, including trips with invalid times."""
    return models.predict_durations(Tables(spark, data_dir).timetable)

"""Rail and air comparisons: connectivity, distance and CO2 emissions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import is_valid_point
from milepost.functions.services import PLANE, TRAIN, crosses_border
from milepost.functions.text import null_to_empty
from milepost.operators.joins import (
    explode_endpoints,
    endpoint_columns,
    lookup_join,
    join_endpoints,
)
from milepost.operators.lineage import checkpoint, run_concurrently
from milepost.operators.numbering import with_running_total
from milepost.operators.proximity import join_within_distance
from milepost.plans.transport_mart import TransportMart

_AIRPORT_PAIR_KEY = ["airport_a", "airport_b"]


def _sorted_pair_columns(
    columns: Sequence[str], aliases: Sequence[str]
) -> list[Column]:
    return [F.least(*columns).alias(aliases[0]), F.greatest(*columns).alias(aliases[1])]


def compare_trains_and_flights(
    trains: DataFrame, flights: DataFrame, radius_km: float = 30.0
) -> DataFrame:
    """Count the direct trains and compute their CO2 savings for each airport pair with flights.

    A train matches if each endpoint is within ``radius_km`` of one of the two airports. Trips are pre-aggregated
    by endpoint pair, so the spatial join processes each location once regardless of its trip count.
    """
    code_columns = endpoint_columns("stop_id")
    air = flights.filter(F.col(code_columns[0]) != F.col(code_columns[1])).groupBy(
        *endpoint_columns("stop_id", "lat", "lon")
    )
    rail = trains.groupBy(*endpoint_columns("lat", "lon"))
    aggregates = (
        F.count("*").alias("trips"),
        F.count_if("is_night").alias("night_trips"),
        F.sum("co2_kg").alias("co2_kg"),
    )
    air, rail = run_concurrently(
        trains.sparkSession,
        lambda: checkpoint(air.agg(*aggregates)),
        lambda: checkpoint(rail.agg(*aggregates)),
    )

    airports = explode_endpoints(air, ["stop_id", "lat", "lon"]).selectExpr(
        "stop_id AS airport", "lat AS airport_lat", "lon AS airport_lon"
    )
    rail_endpoints = explode_endpoints(rail, ["lat", "lon"]).select("lat", "lon")
    nearby_airports = join_within_distance(
        rail_endpoints.distinct(),
        ("lat", "lon"),
        airports.distinct(),
        ("airport_lat", "airport_lon"),
        radius_km,
    )
    mean_co2 = F.sum("co2_kg") / F.sum("trips")
    train_stats = (
        join_endpoints(
            rail,
            nearby_airports.select("lat", "lon", "airport"),
            ["lat", "lon"],
            how="inner",
        )
        .select(
            *rail.columns,
            *_sorted_pair_columns(endpoint_columns("airport"), _AIRPORT_PAIR_KEY),
        )
        .distinct()
        .groupBy(*_AIRPORT_PAIR_KEY)
        .agg(
            F.sum("trips").alias("train_trips"),
            F.sum("night_trips").alias("night_trips"),
            mean_co2.alias("train_co2_kg"),
        )
    )
    flight_stats = air.groupBy(
        *_sorted_pair_columns(code_columns, _AIRPORT_PAIR_KEY)
    ).agg(F.sum("trips").alias("flights"), mean_co2.alias("flight_co2_kg"))
    return (
        flight_stats.join(train_stats, _AIRPORT_PAIR_KEY, "left")
        .fillna(0, ["train_trips", "night_trips"])
        .withColumn("saved_co2_kg", F.col("flight_co2_kg") - F.col("train_co2_kg"))
    )


def find_nearest_stations(
    airports: DataFrame, stations: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Find the nearest mart station and the station count within ``radius_km`` of each cleaned airport.

    Airports with invalid coordinates are excluded.
    """
    valid_airports = airports.filter(is_valid_point("lat", "lon")).select(
        "icao_code", "lat", "lon"
    )
    nearest = F.min(
        F.struct(F.col("km").alias("distance_km"), "station_id", "station_name")
    )
    matches = (
        join_within_distance(
            stations,
            ("latitude", "longitude"),
            valid_airports,
            ("lat", "lon"),
            radius_km,
        )
        .groupBy("icao_code")
        .agg(nearest.alias("nearest"), F.count("*").alias("candidates"))
    )
    return valid_airports.join(matches, "icao_code", "left").selectExpr(
        "icao_code",
        "nearest.station_id",
        "nearest.station_name",
        "nearest.distance_km",
        "coalesce(candidates, 0) AS candidates",
    )


def compare_night_and_day_trips(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, distance and CO2 for day trains, night trains and planes by departure country.

    The median is exact and is computed from cumulative counts over distinct distances, because Spark's built-in
    median would collect all of a group's distances in a single task.
    """
    group_keys = ["country", "kind"]
    kind = (
        F.when(F.col("transport_type") == PLANE, "plane")
        .when(F.col("is_night"), "night_train")
        .otherwise("day_train")
    )
    histogram = checkpoint(
        trips.groupBy(
            null_to_empty("departure_country").alias("country"),
            kind.alias("kind"),
            "distance_km",
        ).agg(
            F.count("*").alias("alike"),
            F.count_if(crosses_border(*endpoint_columns("country"))).alias("crossing"),
            F.sum("co2_kg").alias("co2_kg"),
        )
    )
    group_sizes = histogram.groupBy(*group_keys).agg(F.sum("alike").alias("trips"))
    ranked = lookup_join(
        with_running_total(
            histogram, group_keys, ["distance_km"], F.col("alike"), "up_to"
        ),
        group_sizes,
        group_keys,
        "inner",
    )
    lower_median, upper_median = (
        F.expr(f"min(distance_km) FILTER (WHERE up_to >= (trips + {offset}) DIV 2)")
        for offset in (1, 2)
    )
    totals = ranked.groupBy(*group_keys, "trips").agg(
        F.sum("crossing").alias("cross_border_trips"),
        F.sum(F.col("distance_km") * F.col("alike")).alias("total_km"),
        F.sum("co2_kg").alias("total_co2_kg"),
        ((lower_median + upper_median) / 2).alias("median_km"),
    )
    return totals.withColumn(
        "co2_per_100km", 100 * F.col("total_co2_kg") / F.col("total_km")
    )


def aggregate_country_pair_flows(mart: TransportMart) -> DataFrame:
    """Aggregate train, night train and air connections by country pair, including domestic connections."""
    country_columns = endpoint_columns("pays")
    is_train, is_flight = (F.col("type_transport") == mode for mode in (TRAIN, PLANE))
    flows = (
        mart.detailed.dropna(subset=country_columns)
        .groupBy(*_sorted_pair_columns(country_columns, ["country_a", "country_b"]))
        .agg(
            F.count_if(is_train).alias("train_links"),
            F.count_if("is_night").alias("night_links"),
            F.count_if(is_flight).alias("air_links"),
            F.avg(F.when(is_train, F.col("co2_kg"))).alias("train_co2_kg"),
            F.avg(F.when(is_flight, F.col("co2_kg"))).alias("air_co2_kg"),
        )
    )
    return flows.withColumn(
        "rail_share", F.expr("train_links / (train_links + air_links)")
    )


def estimate_distance_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate trip distance percentiles by transport type and night flag, without interpolation."""
    quantiles = F.percentile_approx(
        "distance_km",
        [percent / 100 for percent in percentiles],
        round(1 / relative_error),
    )
    return (
        trips.groupBy("transport_type", "is_night")
        .agg(F.count("*").alias("trips"), quantiles.alias("lengths"))
        .select("*", F.posexplode("lengths").alias("index", "distance_km"))
        .select(
            "transport_type",
            "is_night",
            F.get(F.lit(list(percentiles)), "index").alias("percent"),
            "trips",
            "distance_km",
        )
    )

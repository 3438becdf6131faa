"""Train detour factors: the ratio of travelled distance to great-circle distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.geo import (
    great_circle_km,
    has_valid_endpoints,
    is_valid_point,
    trip_distance_km,
)
from milepost.operators.joins import lookup_join, apply_salted_joins
from milepost.operators.selection import first_per_group
from milepost.plans.calls import STOP_KEY, TRIP_KEY, select_sequenced_calls
from milepost.plans.feeds import deduplicate_by_id
from milepost.plans.stops import resolve_parents
from milepost.plans.transport_trips import classify_routes, is_train
from milepost.settings import TransportSettings
from milepost.sources.gtfs import Timetable

# Splitting the 32-bit stop sequence in half caps both calls per stretch and stretches per trip at 65,536.
_STRETCH_BITS = 16
_MIN_DIRECT_KM = 1.0


def _distance_km(start: Column, end: Column) -> Column:
    return great_circle_km(start["lat"], start["lon"], end["lat"], end["lon"])


def _merge_path_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's path segments into one, adding the distances between consecutive segments."""
    hop_km = _distance_km(
        F.lag("finish").over(Window.partitionBy(*keys).orderBy("sequence")),
        F.col("start"),
    )

    def aggregate_endpoint(agg_func, endpoint: str) -> Column:
        return F.struct(
            *(
                agg_func(f"{endpoint}.{axis}", "sequence").alias(axis)
                for axis in ("lat", "lon")
            )
        ).alias(endpoint)

    return (
        segments.withColumn("hop", hop_km)
        .groupBy(*keys)
        .agg(
            F.min("sequence").alias("sequence"),
            aggregate_endpoint(F.min_by, "start"),
            aggregate_endpoint(F.max_by, "finish"),
            F.sum("calls").alias("calls"),
            F.expr("sum(path_km + coalesce(hop, 0))").alias("path_km"),
            F.max(F.greatest("longest_hop_km", "hop")).alias("longest_hop_km"),
        )
    )


def compute_path_detours(
    timetable: Timetable, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Compare each train's path length with the great-circle distance between its first and last calls.

    Only calls with valid coordinates are used. Aggregation runs in two stages, by stretch (a range of stop
    sequence numbers) and then by trip, so no task has to sort a whole trip.
    """
    routes = (
        classify_routes(timetable.routes, settings)
        .filter(is_train())
        .join(timetable.feeds, "feed_id", "left_semi")
    )
    trains = lookup_join(
        deduplicate_by_id(timetable.trips, "trip_id", through="route_id"),
        routes,
        ["feed_id", "route_id"],
        "left_semi",
    )
    stops = (
        resolve_parents(timetable.stops)
        .filter(is_valid_point("lat", "lon"))
        .select("feed_id", "stop_id", "lat", "lon")
    )
    stop_times = timetable.stop_times
    calls = apply_salted_joins(
        select_sequenced_calls(stop_times),
        stop_times,
        (trains, TRIP_KEY, "left_semi"),
        (stops, STOP_KEY, "inner"),
    )
    segments = first_per_group(
        calls, [*TRIP_KEY, "stop_sequence"], ["stop_id"]
    ).selectExpr(
        *TRIP_KEY,
        f"shiftright(stop_sequence, {_STRETCH_BITS}) AS stretch",
        "stop_sequence AS sequence",
        "struct(lat, lon) AS start",
        "struct(lat, lon) AS finish",
        "1L AS calls",
        "0D AS path_km",
        "0D AS longest_hop_km",
    )
    paths = _merge_path_segments(
        _merge_path_segments(segments, [*TRIP_KEY, "stretch"]), TRIP_KEY
    ).filter("calls >= 2")
    distances = paths.select(
        *TRIP_KEY,
        "calls",
        "path_km",
        "longest_hop_km",
        _distance_km(F.col("start"), F.col("finish")).alias("direct_km"),
    )
    return distances.withColumn(
        "detour", F.expr(f"IF(direct_km < {_MIN_DIRECT_KM}, NULL, path_km / direct_km)")
    )


def fit_detour_factors(
    trips: DataFrame, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Fit a least-squares detour factor per train type and report the RMSE of the fitted and default factors.

    Declared distances outside one to three times the great-circle distance indicate bad coordinates and are
    excluded. Fitting a correction to the default factor takes one pass and avoids precision loss from large sums.
    """
    samples = (
        trips.filter(is_train() & has_valid_endpoints())
        .select("train_type", "distance_km", trip_distance_km().alias("direct"))
        .filter(
            f"direct >= {_MIN_DIRECT_KM} AND distance_km BETWEEN direct AND 3 * direct"
        )
    )
    direct_km = F.col("direct")
    residual = F.col("distance_km") - settings.detour_factor * direct_km
    correction = F.avg(residual * direct_km) / F.avg(direct_km * direct_km)
    default_mse = F.avg(residual * residual)
    fitted_mse = F.greatest(
        default_mse - correction * F.avg(residual * direct_km), F.lit(0.0)
    )
    return samples.groupBy("train_type").agg(
        F.count("*").alias("examples"),
        (correction + settings.detour_factor).alias("factor"),
        F.round(F.sqrt(fitted_mse), 2).alias("rmse_km"),
        F.round(F.sqrt(default_mse), 2).alias("default_rmse_km"),
    )

"""Build links from segments: canonicalize stations by frequency, then deduplicate by operator and station pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import from_grid, to_grid
from milepost.functions.text import null_to_empty, stated
from milepost.operators.joins import (
    ENDPOINTS,
    explode_endpoints,
    endpoint_columns,
    lookup_join,
    join_endpoints,
)
from milepost.operators.lineage import checkpoint
from milepost.operators.selection import first_per_group
from milepost.plans.calls import TRIP_KEY
from milepost.plans.rail_segments import track_km
from milepost.settings import RailSettings

_POINT_KEY = ["lat_e4", "lon_e4"]
_SEGMENT_GROUP_KEY = ["country", "operator", *endpoint_columns("station", "lat", "lon")]


def _grid_point_columns() -> dict[str, Column]:
    return {f"{name}_e4": to_grid(name) for name in endpoint_columns("lat", "lon")}


def _collapse_segments(valid_segments: DataFrame) -> DataFrame:
    """Deduplicate each operator's segments by endpoints, keeping the first and the group size as ``trips``.

    Duplicates resolve to the same stations and distance, so only the first can become the link. The count weights
    the station frequencies, and hubs add only their distinct connections to downstream joins, which limits skew.
    """
    value_columns = [
        *TRIP_KEY,
        *(
            name
            for name in valid_segments.columns
            if name not in (*_SEGMENT_GROUP_KEY, *TRIP_KEY)
        ),
    ]
    grouped = valid_segments.groupBy(*_SEGMENT_GROUP_KEY).agg(
        F.min(F.struct(*value_columns)).alias("first"), F.count("*").alias("trips")
    )
    return grouped.select(*_SEGMENT_GROUP_KEY, "first.*", "trips").withColumns(
        _grid_point_columns()
    )


def _count_endpoint_votes(valid_segments: DataFrame) -> DataFrame:
    endpoint_counts = valid_segments.groupBy(
        *endpoint_columns("station", "lat", "lon")
    ).agg(F.count("*").alias("trips"))
    return endpoint_counts.withColumns(_grid_point_columns())


def _select_canonical_names(endpoint_counts: DataFrame) -> DataFrame:
    """Select the most frequent name for each point. ``ends`` and ``departs`` include unnamed endpoints."""
    name_counts = (
        explode_endpoints(endpoint_counts, ["station", *_POINT_KEY], keep=["trips"])
        .groupBy(*_POINT_KEY, stated("station").alias("station_name"))
        .agg(F.sum("trips").alias("ends"), F.bool_or("is_departure").alias("departs"))
        .withColumn("votes", F.when(F.col("station_name").isNotNull(), F.col("ends")))
    )
    sort_key = F.struct(
        -F.col("votes"), -F.length("station_name"), "station_name", "votes"
    )
    points = name_counts.groupBy(*_POINT_KEY).agg(
        F.min(F.when(F.col("votes").isNotNull(), sort_key)).alias("winner"),
        F.sum("votes").alias("total_votes"),
        F.count("votes").alias("spellings"),
        F.sum("ends").alias("ends"),
        F.bool_or("departs").alias("departs"),
    )
    return points.filter("spellings > 0").select(
        *_POINT_KEY,
        "winner.station_name",
        "winner.votes",
        "total_votes",
        "spellings",
        "ends",
        "departs",
    )


def _select_canonical_points(names: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("ends"), ~F.col("departs"), *_POINT_KEY, "ends")
    stations = names.groupBy("station_name").agg(
        F.min(sort_key).alias("winner"),
        F.sum("ends").alias("total_votes"),
        F.count("*").alias("points"),
    )
    return stations.select(
        "station_name",
        from_grid("winner.lat_e4").alias("lat"),
        from_grid("winner.lon_e4").alias("lon"),
        F.col("winner.ends").alias("votes"),
        "total_votes",
        "points",
    )


def get_canonical_names(valid_segments: DataFrame) -> DataFrame:
    """Return the most frequent endpoint name per rounded point, breaking ties by longest name, then sort order."""
    return _select_canonical_names(_count_endpoint_votes(valid_segments)).drop(
        "ends", "departs"
    )


def get_canonical_points(valid_segments: DataFrame) -> DataFrame:
    """Return the most frequent point per canonical name. Ties prefer departure points, then the lowest coordinates."""
    return _select_canonical_points(
        _select_canonical_names(_count_endpoint_votes(valid_segments))
    )


def _canonicalize_stations(segments: DataFrame, condition: Column) -> DataFrame:
    """Replace endpoint names and coordinates with their canonical values in segments matching ``condition``."""
    names = _select_canonical_names(segments.filter(condition))
    stations = lookup_join(
        names.select(*_POINT_KEY, "station_name"),
        _select_canonical_points(names),
        ["station_name"],
        "inner",
    ).select(
        *_POINT_KEY,
        F.struct(F.col("station_name").alias("station"), "lat", "lon").alias(
            "canonical"
        ),
    )
    canonical_columns = {
        f"{endpoint}_{field}": F.coalesce(
            F.when(condition, F.col(f"{endpoint}_canonical.{field}")),
            f"{endpoint}_{field}",
        )
        for endpoint in ENDPOINTS
        for field in ("station", "lat", "lon")
    }
    return join_endpoints(segments, stations, _POINT_KEY).withColumns(canonical_columns)


def build_links(
    valid_segments: DataFrame, settings: RailSettings = RailSettings()
) -> DataFrame:
    """Add ``distance_km``, drop segments below the minimum and keep one per country, operator and unordered station pair."""
    segments = _collapse_segments(valid_segments)
    if settings.unify_stations:
        countries = [code.upper() for code in settings.unify_countries]
        segments = _canonicalize_stations(
            checkpoint(segments),
            F.col("country").isin(countries) if countries else F.lit(True),
        )
    with_distance = segments.select(
        *valid_segments.columns, track_km(settings).alias("distance_km")
    )
    station_names = [
        F.lower(null_to_empty(name)) for name in endpoint_columns("station")
    ]
    return first_per_group(
        with_distance.filter(F.col("distance_km") >= max(settings.min_distance_km, 1)),
        [F.least(*station_names), F.greatest(*station_names), "country", "operator"],
        TRIP_KEY,
    )

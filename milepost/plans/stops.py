"""Resolve stops against their parent stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.countries import plausible_country
from milepost.functions.geo import is_strict_point
from milepost.functions.text import number, stated
from milepost.operators.graph import find_tree_roots
from milepost.operators.joins import lookup_join
from milepost.plans.countries import resolve_default_countries
from milepost.plans.feeds import deduplicate_by_id
from milepost.settings import TransportSettings

_INHERITED_COLUMNS = ("stop_name", "lat", "lon", "country")


def resolve_parents(
    stops: DataFrame, requested_stops: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Return one row per stop, inheriting its parent station's name, coordinates and country where present.

    Only one level is resolved. ``own_country`` holds the stop's own raw value. If ``requested_stops`` is given,
    it is inner-joined on ``feed_id`` and ``stop_id``, giving one row per match with its extra columns appended.
    """
    # Represent unparseable coordinates as NaN until after inheritance, because they also override the child's value.
    lat, lon = (
        F.when(
            F.isnotnull(f"stop_{axis}"),
            F.coalesce(number(f"stop_{axis}"), F.lit(float("nan"))),
        ).alias(axis)
        for axis in ("lat", "lon")
    )
    country_columns = (
        F.col("stop_country").alias(name) for name in ("country", "own_country")
    )
    deduplicated = deduplicate_by_id(
        stops.drop("location_type"), "stop_id", tasks=tasks
    ).select(
        "feed_id",
        "stop_id",
        "stop_name",
        lat,
        lon,
        *country_columns,
        stated("parent_station").alias("parent"),
    )
    parents = deduplicated.selectExpr(
        "feed_id",
        "stop_id AS parent",
        *(f"{name} AS parent_{name}" for name in _INHERITED_COLUMNS),
    )
    if requested_stops is not None:
        deduplicated = deduplicated.join(requested_stops, ["feed_id", "stop_id"])

    # Parents reuse the partitioning from deduplication, so only stops that have a parent are shuffled again.
    children = deduplicated.filter("parent IS NOT NULL").join(
        parents, ["feed_id", "parent"], "left"
    )
    children = children.withColumns(
        {name: F.coalesce(f"parent_{name}", name) for name in _INHERITED_COLUMNS}
    )
    resolved = (
        deduplicated.filter("parent IS NULL")
        .unionByName(children.select(*deduplicated.columns))
        .drop("parent")
    )
    country = F.upper(F.trim("country"))
    coordinates = {axis: F.nanvl(axis, F.lit(None)) for axis in ("lat", "lon")}
    return resolved.withColumns(
        {**coordinates, "country": F.when(~country.isin("", "NAN", "NULL"), country)}
    )


def resolve_stops(
    stops: DataFrame,
    feeds: DataFrame,
    settings: TransportSettings = TransportSettings(),
) -> DataFrame:
    """Resolve parents, then optionally fill missing countries from the feed and set implausible ones to null."""
    resolved = resolve_parents(stops)
    if settings.fill_missing_country:
        resolved = (
            lookup_join(
                resolved,
                resolve_default_countries(feeds, settings.default_feed_country),
                ["feed_id"],
            )
            .withColumn("country", F.coalesce("country", "default_country"))
            .drop("default_country")
        )
    if settings.country_box_margin is not None:
        resolved = resolved.withColumn(
            "country",
            plausible_country("country", "lat", "lon", settings.country_box_margin),
        )
    return resolved


def get_located_stops(
    stops: DataFrame, requested_stops: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Return the resolved stops that pass the rail mart's strict coordinate validation."""
    return resolve_parents(stops, requested_stops, tasks).filter(
        is_strict_point("lat", "lon")
    )


def find_root_stations(stops: DataFrame) -> DataFrame:
    """Return each stop's root station and depth, setting ``is_cyclic`` if its parent chain contains a cycle."""
    edges = deduplicate_by_id(stops, "stop_id", through="parent_station").select(
        "feed_id",
        F.col("stop_id").alias("node"),
        stated("parent_station").alias("parent"),
    )
    roots = find_tree_roots(edges, "feed_id").toDF(
        "feed_id", "stop_id", "root_stop_id", "depth"
    )
    return roots.withColumn("is_cyclic", F.isnull("root_stop_id"))

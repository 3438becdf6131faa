"""Spatial joins and clustering by great-circle distance, implemented as equi-joins on a grid.

The grid consists of 3D cubes, so it has no discontinuity at the antimeridian and no distortion at the poles.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import (
    EARTH_RADIUS_KM,
    from_grid,
    great_circle_km,
    to_cartesian,
)
from milepost.operators.graph import connected_components
from milepost.operators.joins import lookup_join, maybe_matching, bloom_lookup_join
from milepost.operators.lineage import checkpoint, scratch_table

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"_cube_{axis}" for axis in _AXES]
# Cube side lengths, as multiples of the search radius. On average, a search overlaps 2 join cubes and 1.1 regions.
_JOIN_SIDE = 8
_REGION_SIDE = 64


def _with_cube(df: DataFrame, coords: Column, side: float) -> DataFrame:
    return df.withColumns(
        {
            cube_col: F.floor(coords[axis] / side)
            for cube_col, axis in zip(_CUBE_COLUMNS, _AXES)
        }
    )


def _explode_nearby_cubes(
    df: DataFrame, coords: Column, radius_km: float, side: float
) -> DataFrame:
    """Explode each row into one row per cube within ``radius_km`` of it on every axis."""
    for cube_col, axis in zip(_CUBE_COLUMNS, _AXES):
        indices = F.sequence(
            F.floor((coords[axis] - radius_km) / side),
            F.floor((coords[axis] + radius_km) / side),
        )
        df = df.withColumn(cube_col, F.explode(indices))
    return df


def _join_nearby_candidates(
    df: DataFrame,
    coords: Column,
    probes: DataFrame,
    probe_coords: Column,
    radius_km: float,
    keys: Sequence[str],
) -> DataFrame:
    """Return a superset of the pairs within ``radius_km``, each once. Only probes near a cube face are replicated."""
    side = _JOIN_SIDE * radius_km
    row_cubes = _with_cube(df, coords, side)
    probe_cubes = _explode_nearby_cubes(probes, probe_coords, radius_km, side)
    return lookup_join(row_cubes, probe_cubes, [*keys, *_CUBE_COLUMNS], "inner").drop(
        *_CUBE_COLUMNS
    )


def with_region(
    df: DataFrame, point_cols: tuple[str, str], radius_km: float
) -> DataFrame:
    """Add each point's ``region``. Regions are much wider than ``radius_km`` and serve as a cheap join prefilter."""
    cubes_df = _with_cube(df, to_cartesian(*point_cols), _REGION_SIDE * radius_km)
    return cubes_df.withColumn("region", F.xxhash64(*_CUBE_COLUMNS)).drop(
        *_CUBE_COLUMNS
    )


def explode_nearby_regions(
    df: DataFrame, point_cols: tuple[str, str], radius_km: float
) -> DataFrame:
    """Explode each row into one row per ``region`` that ``with_region`` may assign to a point within ``radius_km``."""
    cubes_df = _explode_nearby_cubes(
        df, to_cartesian(*point_cols), radius_km, _REGION_SIDE * radius_km
    )
    return cubes_df.withColumn("region", F.xxhash64(*_CUBE_COLUMNS)).drop(
        *_CUBE_COLUMNS
    )


def join_within_distance(
    df: DataFrame,
    point_cols: tuple[str, str],
    probes: DataFrame,
    probe_cols: tuple[str, str],
    radius_km: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` on ``keys`` to the ``probes`` within ``radius_km``, adding the distance as the column ``km``.

    ``point_cols`` and ``probe_cols`` are (latitude, longitude) column names. Pass the smaller side as ``probes``.
    """
    candidates = _join_nearby_candidates(
        df,
        to_cartesian(*point_cols),
        probes,
        to_cartesian(*probe_cols),
        radius_km,
        keys,
    )
    return candidates.withColumn(
        "km", great_circle_km(*point_cols, *probe_cols)
    ).filter(F.col("km") <= radius_km)


def _squared_box_distance(
    low_a: Column, high_a: Column, low_b: Column, high_b: Column
) -> Column:
    """Return the squared distance between two bounding boxes. A point is a box with identical corners."""
    gaps = (
        F.greatest(low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], F.lit(0.0))
        for axis in _AXES
    )
    return sum(F.pow(gap, 2) for gap in gaps)


def _build_cell_edges(
    points: DataFrame, chord_km: float, keys: Sequence[str]
) -> DataFrame:
    """Build one edge per pair of cells that contain points within ``chord_km`` of each other."""
    cells = points.groupBy("node", *keys).agg(
        F.collect_list("at").alias("points"),
        F.struct(*(F.min(f"at.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(f"at.{axis}").alias(axis) for axis in _AXES)).alias("high"),
    )
    other_cells = cells.toDF(
        "neighbour", *keys, "other_points", "other_low", "other_high"
    )
    box = (F.col("low"), F.col("high"))
    other_box = (F.col("other_low"), F.col("other_high"))
    # On each axis, a point is at most one cell side from the low corner of its cell's bounding box.
    search_radius = chord_km + chord_km / math.sqrt(3)

    def is_within_chord(*corners: Column) -> Column:
        return _squared_box_distance(*corners) <= chord_km**2

    def has_neighbour(point: Column) -> Column:
        return is_within_chord(point, point, *other_box) & F.exists(
            "other_points", lambda other: is_within_chord(point, point, other, other)
        )

    return (
        _join_nearby_candidates(
            cells, box[0], other_cells, other_box[0], search_radius, keys
        )
        .filter(
            (F.col("node") < F.col("neighbour"))
            & is_within_chord(*box, *other_box)
            & F.exists("points", has_neighbour)
        )
        .select("node", "neighbour")
    )


def with_clusters(
    df: DataFrame, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a single-linkage ``cluster`` label, linking points with equal ``keys`` that are at most ``radius_km`` apart.

    ``df`` must be materialized and have the columns ``lat_e4`` and ``lon_e4`` (see ``to_grid``).

    Point pairs are never materialized. Cells are small enough that all points in one are linked, so the graph has
    one node per cell, each with a bounded number of neighbours. However dense the stops are, the resolution of the
    coordinate grid caps the number of distinct points per cell. A cell without neighbours forms its own cluster,
    and its rows are labelled without a shuffle.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    coords = to_cartesian(from_grid("lat_e4"), from_grid("lon_e4"))
    node = F.concat_ws(
        " ",
        *(F.floor(coords[axis] / (chord_km / math.sqrt(3))) for axis in _AXES),
        *keys,
    )
    points = checkpoint(df.select(*keys, "lat_e4", "lon_e4").distinct())
    components = connected_components(
        _build_cell_edges(
            points.withColumns({"at": coords, "node": node}), chord_km, keys
        )
    )
    labelled_df = bloom_lookup_join(
        df.withColumn("_node", node), components.toDF("_node", "_component"), ["_node"]
    )
    return labelled_df.select(
        *df.columns, F.coalesce("_component", "_node").alias("cluster")
    )


def cluster_points(
    points: DataFrame, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct points with their ``keys`` and the ``cluster`` label from ``with_clusters``."""
    return with_clusters(
        scratch_table(points.select(*keys, "lat_e4", "lon_e4").distinct()),
        radius_km,
        keys,
    )

"""Entity resolution for stations across feeds, tolerating spelling differences and imprecise or corrupt coordinates.

Stops are first clustered into *spots*: nearby stops with the same name key. Matching rules then add edges between
spots, and each connected component is a station. Only spots are compared pairwise, and same-name spots are
spatially separated by construction, so each has few candidates no matter how many stops share a hub or a name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.countries import plausible_country
from milepost.functions.geo import great_circle_km, is_strict_point, to_grid
from milepost.functions.names import name_key
from milepost.functions.text import stated
from milepost.operators.graph import connected_components
from milepost.operators.joins import lookup_join, maybe_matching, bloom_lookup_join
from milepost.operators.lineage import checkpoint, scratch_table
from milepost.operators.partitioning import partition_count
from milepost.operators.proximity import (
    with_region,
    explode_nearby_regions,
    join_within_distance,
    with_clusters,
)
from milepost.operators.selection import first_per_group

_POINT_KEY = ["lat_e4", "lon_e4"]
# In shorter words, a single letter can distinguish different places, e.g. Ost and Est, or Terminal A and B.
_MIN_TYPO_WORD_LENGTH = 5


def _assign_spots(stops: DataFrame, radius_km: float) -> DataFrame:
    """Assign each stop a ``spot`` by clustering on name key and location.

    Unnamed stops are grouped by grid point. Each stop without valid coordinates gets its own spot.
    """
    has_valid_point = is_strict_point("lat", "lon")
    keyed_stops = checkpoint(
        stops.select(
            "feed_id",
            "stop_id",
            "stop_name",
            name_key("stop_name").alias("name"),
            "lat",
            "lon",
            *(
                F.when(has_valid_point, to_grid(axis)).alias(f"{axis}_e4")
                for axis in ("lat", "lon")
            ),
            "country",
            plausible_country("country", "lat", "lon").isNull().alias("doubtful"),
        )
    )
    has_name_and_point = F.expr(
        "name IS NOT NULL AND lat_e4 IS NOT NULL AND lon_e4 IS NOT NULL"
    )
    clustered = with_clusters(
        keyed_stops.filter(has_name_and_point), radius_km, ["name"]
    ).withColumnRenamed("cluster", "spot")
    fallback_id = F.expr(
        "IF(lat_e4 IS NULL, concat('stop ', feed_id, ' ', stop_id), concat('point ', lat_e4, ' ', lon_e4))"
    )
    return clustered.unionByName(
        keyed_stops.filter(~has_name_and_point).withColumn("spot", fallback_id)
    )


def _explode_typo_variants(spots: DataFrame) -> DataFrame:
    """Return one row per spot and ``variant``: a hash of its name with at most one letter deleted from a long word.

    Names that differ by one typo share a variant, so it serves as a blocking key and avoids an all-pairs comparison.
    """
    words = spots.selectExpr("*", "split(name, ' ') AS words").selectExpr(
        "*", "posexplode(words) AS (index, word)"
    )
    return (
        words.filter(
            F.col("word").rlike(rf"^\p{{L}}{{{_MIN_TYPO_WORD_LENGTH - 1},}}\z")
        )
        .selectExpr(
            "*",
            "xxhash64(index, slice(words, 1, index), slice(words, index + 2, size(words))) AS context",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, IF(length(word) < {_MIN_TYPO_WORD_LENGTH}, 0, length(word)))) AS gap",
        )
        .selectExpr(
            *spots.columns,
            "xxhash64(context, IF(gap = 0, word, overlay(word, '', gap, 1))) AS variant",
        )
    )


def _find_shared_variants(spots: DataFrame, radius_km: float) -> DataFrame:
    """Return each spot's variants that are shared by multiple names and may match a spot within ``radius_km``.

    A name has about a dozen variants, nearly all unique within their region. Only a short hash of each is shuffled
    to filter those out; a hash collision just retains a variant that matches nothing.
    """

    def explode_regional_variants(df: DataFrame) -> DataFrame:
        return _explode_typo_variants(df).withColumn(
            "key", F.shiftrightunsigned(F.xxhash64("variant", "region"), 24)
        )

    def has_neighbour(a: Column) -> Column:
        return F.exists(
            "points",
            lambda b: (a != b)
            & (great_circle_km(a.lat, a.lon, b.lat, b.lon) <= radius_km),
        )

    # Count each name once per region, or twice if two of its spots were separated only by rounding.
    names = explode_nearby_regions(spots, ("lat", "lon"), radius_km).groupBy(
        "name", "region"
    )
    names = names.agg(F.collect_list(F.struct("lat", "lon")).alias("points"))
    names = names.select(
        "name",
        "region",
        F.when(F.exists("points", has_neighbour), 2).otherwise(1).alias("uses"),
    )
    num_partitions = partition_count(
        spots.sparkSession, spots.agg(F.sum(F.length("name"))).first()[0] or 0
    )
    key_counts = (
        explode_regional_variants(names)
        .repartition(num_partitions, "key")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"))
    )
    duplicate_keys = scratch_table(key_counts.filter("uses > 1").select("key"))
    candidates = maybe_matching(
        explode_regional_variants(with_region(spots, ("lat", "lon"), radius_km)),
        duplicate_keys,
        ["key"],
    )
    candidates = scratch_table(candidates.select("spot", "variant", "lat", "lon"))

    name_hash = F.xxhash64("name")
    variants = maybe_matching(_explode_typo_variants(spots), candidates, ["variant"])
    shared_variants = (
        variants.groupBy("variant")
        .agg((F.min(name_hash) != F.max(name_hash)).alias("shared"))
        .filter("shared")
    )
    return lookup_join(candidates, shared_variants, ["variant"], "left_semi")


def _find_nearby_edges(
    spots: DataFrame, probes: DataFrame, join_key: str, radius_km: float
) -> DataFrame:
    """Return edges from each probe (``node``) to other spots within ``radius_km`` that share its ``join_key``."""
    probes = probes.selectExpr(
        "spot AS node", join_key, "lat AS probe_lat", "lon AS probe_lon"
    )
    spots = spots.selectExpr("spot AS neighbour", join_key, "lat", "lon")
    pairs = join_within_distance(
        spots, ("lat", "lon"), probes, ("probe_lat", "probe_lon"), radius_km, [join_key]
    )
    return pairs.filter("node != neighbour").select("node", "neighbour", "km")


def _repair_coordinate(column: str, limit: int) -> Column:
    """Return candidate values for a coordinate: unchanged if in range, else with the decimal separator restored."""
    value = F.col(column)
    mantissa = F.try_divide(value, F.pow(10.0, F.floor(F.log10(F.abs(value)))))
    return F.when(
        F.abs(value) > limit, F.array(mantissa / 10, mantissa, mantissa * 10)
    ).otherwise(F.array(value))


def _generate_repair_candidates(spots: DataFrame) -> DataFrame:
    """Generate candidate points that correct swapped coordinates or a missing decimal separator or leading digit."""
    lat, lon = F.col("lat"), F.col("lon")

    def make_point(latitude: Column, longitude: Column) -> Column:
        return F.struct(latitude.alias("lat"), longitude.alias("lon"))

    scaled = F.flatten(
        F.transform(
            _repair_coordinate("lat", 90),
            lambda latitude: F.transform(
                _repair_coordinate("lon", 180),
                lambda longitude: make_point(latitude, longitude),
            ),
        )
    )
    prefixed = F.array(
        *(
            F.when(lat.between(0, 10), make_point(lat + offset, lon))
            for offset in range(30, 80, 10)
        )
    )
    candidates = F.array_remove(
        F.array_compact(F.concat(F.array(make_point(lon, lat)), scaled, prefixed)),
        make_point(lat, lon),
    )
    return spots.select("spot", "name", F.inline(candidates)).filter(
        is_strict_point("lat", "lon")
    )


def _find_repaired_edges(
    spots: DataFrame, located_spots: DataFrame, radius_km: float
) -> DataFrame:
    """Return edges from each spot to same-name located spots within ``radius_km`` of one of its repair candidates.

    Most coordinates are already correct, so ``_generate_repair_candidates`` moves them to regions with no stops.
    Those candidates are filtered out before the join.
    """
    candidates = with_region(
        _generate_repair_candidates(spots), ("lat", "lon"), radius_km
    )
    candidates = scratch_table(
        maybe_matching(
            candidates,
            explode_nearby_regions(located_spots, ("lat", "lon"), radius_km),
            ["region"],
        )
    )
    return _find_nearby_edges(
        maybe_matching(located_spots, candidates, ["name"]),
        candidates,
        "name",
        radius_km,
    )


def _find_unique_match_edges(
    spots: DataFrame, candidates: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return edges from spots to the candidate matching on ``join_keys``, where exactly one candidate spot matches."""
    candidates = maybe_matching(candidates, spots, join_keys)
    id_bounds = candidates.groupBy(*join_keys).agg(
        F.min("spot").alias("neighbour"), F.max("spot").alias("last")
    )
    return lookup_join(
        spots, id_bounds.filter("neighbour = last"), join_keys, "inner"
    ).selectExpr("spot AS node", "neighbour")


def _build_match_edges(stops: DataFrame, radius_km: float) -> DataFrame:
    """Build edges between spots that belong to the same station.

    Each spot keeps at most one heuristic edge, so it cannot bridge two distinct stations with the same name.
    """
    representative = F.min(F.struct("doubtful", "lat", "lon", "lat_e4", "country"))
    spots = (
        stops.filter("name IS NOT NULL")
        .groupBy("spot", "name")
        .agg(representative.alias("typical"))
    )
    spots = checkpoint(spots.select("spot", "name", "typical.*"))
    located_spots = spots.filter("lat_e4 IS NOT NULL")
    unlocated_spots = spots.filter("lat_e4 IS NULL")

    shared_variants = checkpoint(_find_shared_variants(located_spots, radius_km))
    heuristic_edges = (
        _find_repaired_edges(spots, located_spots, radius_km)
        .unionByName(
            _find_unique_match_edges(unlocated_spots, located_spots, ["name"]),
            allowMissingColumns=True,
        )
        .unionByName(
            _find_unique_match_edges(
                unlocated_spots,
                located_spots.filter("NOT doubtful"),
                ["name", "country"],
            ),
            allowMissingColumns=True,
        )
    )
    unnamed_stop_edges = _find_unique_match_edges(
        stops.filter("name IS NULL"), stops.filter("name IS NOT NULL"), _POINT_KEY
    )
    return (
        _find_nearby_edges(shared_variants, shared_variants, "variant", radius_km)
        .union(first_per_group(heuristic_edges, ["node"], ["km", "neighbour"]))
        .drop("km")
        .union(unnamed_stop_edges)
    )


def _summarize_stations(station_stops: DataFrame) -> DataFrame:
    """Return each station's id, most frequent name and plausible coordinates, and feed count."""
    usage_counts = station_stops.groupBy(
        "station", stated("stop_name").alias("spelling"), "doubtful", *_POINT_KEY
    ).agg(
        F.count("*").alias("uses"), F.min("lat").alias("lat"), F.min("lon").alias("lon")
    )
    canonical_values = usage_counts.groupBy("station").agg(
        F.expr(
            "min(struct(-uses, length(spelling), spelling)) FILTER (WHERE spelling IS NOT NULL) AS name"
        ),
        F.expr(
            "min(struct(doubtful, -uses, lat, lon)) FILTER (WHERE lat_e4 IS NOT NULL) AS point"
        ),
    )
    feed_summary = (
        station_stops.groupBy("station", "feed_id")
        .agg(F.min("stop_id").alias("stop_id"))
        .groupBy("station")
        .agg(
            F.expr("min_by(concat(feed_id, ':', stop_id), feed_id) AS station_id"),
            F.count("*").alias("station_feeds"),
        )
    )
    return feed_summary.join(canonical_values, "station").selectExpr(
        "station",
        "station_id",
        "name.spelling AS station_name",
        "point.lat AS station_lat",
        "point.lon AS station_lon",
        "station_feeds",
    )


def match_stations(resolved_stops: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Assign each stop to a station; ``station_id`` is the ``feed:stop`` id of the station's first stop.

    Stops match if they are within ``radius_km``, before or after coordinate repair, and their normalized names
    differ by at most one typo. A stop without valid coordinates matches by name if the match is unique globally or
    within its country. An unnamed stop matches by grid point if only one name occurs there. Stations with the same
    name in different locations remain separate.
    """
    stops = checkpoint(_assign_spots(resolved_stops, radius_km))
    components = connected_components(_build_match_edges(stops, radius_km)).toDF(
        "spot", "component"
    )
    station_stops = bloom_lookup_join(stops, components, ["spot"]).withColumn(
        "station", F.coalesce("component", "spot")
    )
    assignments = station_stops.select("feed_id", "stop_id", "stop_name", "station")
    return lookup_join(
        assignments, _summarize_stations(station_stops), ["station"], "inner"
    ).drop("station")

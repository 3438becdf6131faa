"""Identify physical stations across feeds by clustering nearby stops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import from_grid, is_valid_point, to_grid
from milepost.operators.joins import lookup_join
from milepost.operators.lineage import checkpoint
from milepost.operators.proximity import with_clusters
from milepost.plans.stops import resolve_parents

_POINT_KEY = ["lat_e4", "lon_e4"]


def cluster_stops_by_proximity(
    stops: DataFrame, link_km: float = 0.1, wanted: Column | None = None
) -> DataFrame:
    """Cluster stops with valid coordinates across feeds by single linkage within ``link_km``, ignoring names.

    Each stop gets its cluster's minimum rounded (lat, lon) pair, stop count and feed count. The optional ``wanted``
    predicate on the resolved stops filters only the output; excluded stops still take part in clustering.
    """
    located_stops = checkpoint(
        resolve_parents(stops)
        .filter(is_valid_point("lat", "lon"))
        .withColumn("wanted", F.lit(True) if wanted is None else wanted)
        .select(
            "feed_id",
            "stop_id",
            "wanted",
            to_grid("lat").alias("lat_e4"),
            to_grid("lon").alias("lon_e4"),
        )
    )
    clustered_stops = checkpoint(with_clusters(located_stops, link_km))
    cluster_stats = (
        clustered_stops.groupBy("cluster", "feed_id")
        .agg(F.min(F.struct(*_POINT_KEY)).alias("least"), F.count("*").alias("stops"))
        .groupBy("cluster")
        .agg(
            F.min("least").alias("least"),
            F.sum("stops").alias("cluster_stops"),
            F.count("*").alias("cluster_feeds"),
        )
    )
    return lookup_join(
        clustered_stops.filter("wanted"), cluster_stats, ["cluster"], "inner"
    ).select(
        "feed_id",
        "stop_id",
        from_grid("least.lat_e4").alias("cluster_lat"),
        from_grid("least.lon_e4").alias("cluster_lon"),
        "cluster_stops",
        "cluster_feeds",
    )

"""The long-distance rail network as a graph, with stations as nodes and the links of all operators as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import stated
from milepost.operators.graph import (
    symmetrize_edges,
    connected_components,
    shortest_paths,
)
from milepost.operators.joins import lookup_join
from milepost.operators.lineage import scratch_table


def _build_edges(links: DataFrame) -> DataFrame:
    """Build edges from links between named stations, using the lowercased station name as the node id."""
    edges = links.select(
        F.lower(stated("departure_station")).alias("node"),
        F.lower(stated("arrival_station")).alias("neighbour"),
        F.col("distance_km").alias("length"),
        F.xxhash64("country").alias("region"),
    )
    return scratch_table(edges.dropna(subset=["node", "neighbour"]))


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each station's connected component, labelled by its minimum station name, with station and link counts."""
    edges = _build_edges(links)
    out_degrees = edges.groupBy("node").agg(F.count("*").alias("departures"))
    stations = connected_components(edges)
    component_stats = (
        stations.join(out_degrees, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("name"),
            F.count("*").alias("stations"),
            F.sum("departures").alias("links"),
        )
    )
    return lookup_join(stations, component_stats, ["component"], "inner").selectExpr(
        "node AS station", "name AS component", "stations", "links"
    )


def compute_hub_distances(links: DataFrame) -> DataFrame:
    """Compute the shortest distance and fewest legs from the highest-degree station to each reachable station."""
    edges = (
        symmetrize_edges(_build_edges(links))
        .groupBy("node", "neighbour")
        .agg(F.min("length").alias("length"), F.min("region").alias("region"))
    )
    degrees = edges.groupBy("node").agg(
        F.count_if(F.col("node") != F.col("neighbour")).alias("neighbours")
    )
    hub_row = degrees.orderBy(F.desc("neighbours"), "node").first()
    hub = F.lit(hub_row and hub_row["node"]).cast("string")
    paths = shortest_paths(edges, edges.filter(F.col("node") == hub)).withColumn(
        "hub", hub
    )
    return paths.selectExpr(
        "node AS station", "hub", "length AS distance_km", "int(legs) AS legs"
    )

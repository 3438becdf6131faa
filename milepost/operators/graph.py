"""Graph algorithms over edge tables, with no depth limit. Each iteration is materialized to the shared folder."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators import graph_tasks
from milepost.operators.joins import lookup_join, maybe_matching
from milepost.operators.lineage import scratch_scope, scratch_table

# A task needs a few tens of megabytes to process this many edges.
_EDGES_PER_TASK = 250_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge between ``node`` and ``neighbour`` in both directions."""
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    other_cols = [name for name in edges.columns if name not in ("node", "neighbour")]
    return edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse_edge)), *other_cols
    )


def _elect_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the reachable node with the lowest hash, within each partition that contains its edges."""
    node_type = edges.schema["node"].dataType.simpleString()
    ranked = edges.select(
        "*",
        *(
            F.xxhash64(F.lit(seed), name).alias(f"{name}_rank")
            for name in edges.columns
        ),
    )
    return ranked.mapInArrow(
        graph_tasks.local_leaders, f"node {node_type}, component {node_type}"
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    local_leaders = _elect_local_leaders(
        symmetrize_edges(edges).hint("rebalance", "node"), seed
    )
    return local_leaders.groupBy("node").agg(F.min("component").alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("node", "neighbour"):
        edges = (
            lookup_join(edges, leaders.toDF(endpoint, "leader"), [endpoint], "inner")
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(
            F.least("node", "neighbour").alias("node"),
            F.greatest("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of undirected ``(node, neighbour)`` edges and return ``(node, component)``.

    The label is an arbitrary member of the component. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): each iteration merges nodes into leaders, shrinking the graph by a constant factor, so even a path graph
    takes only O(log n) iterations. Tasks merge all nodes connected within their partition, not just direct
    neighbours, and a high-degree node's edges may be split across tasks. Once at most ``edges_per_task`` edges
    remain, a single task processes the rest.
    """

    def relabel(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        merged = lookup_join(fine, coarse.toDF("component", "merged"), ["component"])
        return merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )

    with scratch_scope() as retain:
        levels = []
        edges = scratch_table(edges.select("node", "neighbour"))
        while edges.count() > edges_per_task:
            levels.append(scratch_table(_elect_leaders(edges, seed=len(levels))))
            edges = scratch_table(_contract_edges(edges, levels[-1]))
        return retain(
            reduce(
                relabel,
                reversed(levels),
                _elect_local_leaders(symmetrize_edges(edges).coalesce(1), len(levels)),
            )
        )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``length`` and, independently, minimum ``legs`` from any source to each reachable node.

    ``edges`` are directed ``(node, neighbour, length, region)`` with non-negative integer lengths. In each
    Bellman-Ford iteration, every task relaxes its own edges until convergence. Edges are partitioned by
    ``region``, any value that neighbouring edges tend to share, so the iteration count grows with the number of
    partitions a path crosses rather than its hop count. An iteration shuffles only regions where the previous one
    improved a node, and writes only its own updates. Regions affect only performance, and large ones are split.
    """
    schema = f"node {edges.schema['node'].dataType.simpleString()}, length bigint, legs bigint"
    cost = F.col("length") + F.col("legs")

    def min_per_node(paths: DataFrame) -> DataFrame:
        return paths.groupBy("node").agg(
            *(F.min(name).alias(name) for name in paths.columns[1:])
        )

    with scratch_scope() as retain:
        weighted_edges = edges.select(
            "node", "neighbour", F.col("length").cast("bigint").alias("step"), "region"
        )
        edges = scratch_table(weighted_edges.withColumn("region", F.xxhash64("region")))
        updates = [
            scratch_table(
                sources.selectExpr("node", "0L AS length", "0L AS legs").distinct()
            )
        ]
        while True:
            best = min_per_node(reduce(DataFrame.union, updates))
            if updates[-1].isEmpty():
                return retain(best)
            frontier = maybe_matching(
                edges, maybe_matching(edges, updates[-1], ["node"]), ["region"]
            )
            candidates = (
                lookup_join(frontier, best, ["node"])
                .hint("rebalance", "region")
                .drop("region")
            )
            candidates = candidates.mapInArrow(graph_tasks.local_distances, schema)
            merged = min_per_node(
                candidates.unionByName(
                    best.withColumn("known", cost), allowMissingColumns=True
                )
            )
            updates.append(
                scratch_table(
                    merged.filter(~cost.eqNullSafe(F.col("known"))).drop("known")
                )
            )


def find_tree_roots(nodes: DataFrame, scope: str) -> DataFrame:
    """Follow ``parent`` links to each node's root and return ``(scope, node, root, depth)``.

    ``nodes`` has one row per ``(scope, node)``. A node is a root if its parent is null or missing from the scope.
    Root and depth are null for nodes whose ancestors form a cycle. Uses pointer jumping: each iteration doubles
    the number of links followed, and only unresolved nodes are rewritten.
    """
    node_lookup = nodes.select(
        scope, F.col("node").alias("wanted"), F.lit(True).alias("found")
    )
    has_parent = F.expr("parent IS NOT NULL AND found IS NOT NULL")
    # Roots join to themselves to avoid skew on a null join key.
    level = scratch_table(
        lookup_join(
            nodes.withColumn("wanted", F.coalesce("parent", "node")),
            node_lookup,
            [scope, "wanted"],
        ).select(
            scope,
            "node",
            F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("root"),
            has_parent.cast("bigint").alias("depth"),
            (~has_parent).alias("settled"),
        )
    )
    resolved = []
    # Depths are contiguous, so if an iteration resolves no nodes, all remaining nodes lead into cycles.
    while (
        not level.filter("settled").isEmpty()
        and not level.filter("NOT settled").isEmpty()
    ):
        ancestors = reduce(DataFrame.union, resolved, level).toDF(
            scope, "root", "next", "further", "arrived"
        )
        resolved.append(level.filter("settled"))
        level = scratch_table(
            lookup_join(
                level.filter("NOT settled"), ancestors, [scope, "root"], "inner"
            ).select(
                scope,
                "node",
                F.col("next").alias("root"),
                (F.col("depth") + F.col("further")).alias("depth"),
                F.col("arrived").alias("settled"),
            )
        )
    return reduce(DataFrame.union, resolved, level).select(
        scope,
        "node",
        F.when(F.col("settled"), F.col("root")).alias("root"),
        F.when(F.col("settled"), F.col("depth").cast("int")).alias("depth"),
    )

"""Compare items that share a key in bounded-size tiles, and group the links into connected components.

Each item is assigned to one block of likely similar items from the same size band. Two blocks must be compared if
they share a key and their bands are equal or adjacent. A tile combines a block with its smaller candidate blocks,
up to about one full block of them in total. As a result, no pair is compared twice regardless of how many keys it
shares, and a large cluster of near-duplicates is spread across many tasks. Pairs are never materialized as rows:
a tile emits each item's link count and the minimum item it is connected to.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.kernels.arrays import label_components
from milepost.llm.kernels.memory import release_memory
from milepost.operators.graph import connected_components
from milepost.operators.joins import lookup_join
from milepost.operators.lineage import scratch_table

BLOCK_ITEMS = 1024
_BLOCK_VALUES = 1 << 20
_LARGE_TILE_BYTES = 1 << 18
_MERGE_BATCH_ROWS = 64

# Takes the values of two item lists and a mask of candidate pairs; returns the adjacency matrix of links.
Comparison = Callable[[pa.Array, pa.Array, np.ndarray], np.ndarray]


def with_representatives(df: DataFrame) -> DataFrame:
    """Add ``item``, the minimum ``id`` per ``fingerprint``, and ``copies``, the row count for that fingerprint.

    A row with a null fingerprint is its own representative.
    """
    duplicate_groups = (
        df.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("id").alias("item"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup_join(df, duplicate_groups, ["fingerprint"]).withColumns(
        {"item": F.coalesce("item", "id"), "copies": F.coalesce("copies", F.lit(1))}
    )


def _find_anchors(keys: DataFrame) -> DataFrame:
    """Return each item's anchor: the minimum item it shares a key with."""
    key_anchors = keys.groupBy("key").agg(F.min("item").alias("anchor"))
    anchors = (
        lookup_join(keys, key_anchors, ["key"], "inner")
        .groupBy("item")
        .agg(F.min("anchor").alias("anchor"))
    )
    return anchors.withColumn("component", F.lit(None).cast("bigint"))


def _build_blocks(anchored: DataFrame, block_items: int) -> DataFrame:
    """Group items into blocks by band and component (or anchor, if unknown), splitting oversized groups."""
    cell = F.xxhash64(F.isnull("component"), F.coalesce("component", "anchor"), "band")
    anchored = scratch_table(
        anchored.select(
            "item", "band", "size", "anchor", "component", cell.alias("cell")
        )
    )
    total = F.sum(F.greatest("size", F.lit(_BLOCK_VALUES // block_items)))
    cells = anchored.groupBy("cell").agg(
        total.alias("total"), F.ceil(total / _BLOCK_VALUES).alias("parts")
    )
    block = F.xxhash64("cell", F.pmod(F.xxhash64("item"), "parts"))
    assigned = lookup_join(anchored, cells, ["cell"]).withColumns(
        {"block": block, "weight": F.expr("total DIV parts")}
    )
    return scratch_table(assigned.drop("cell", "total"))


def _map_keys_to_blocks(blocks: DataFrame, keys: DataFrame) -> DataFrame:
    grouped = keys.join(blocks, "item").groupBy(
        "key", "band", "component", F.struct("weight", "block").alias("own")
    )
    return grouped.agg(F.max("leading").alias("leading"))


def _all_block_pairs(key_blocks: DataFrame) -> DataFrame:
    key_blocks = scratch_table(key_blocks)
    lower = key_blocks.filter("leading").selectExpr(
        "key", "own AS other", "band AS lower_band", "component AS theirs"
    )
    return lower.join(key_blocks, "key").filter(
        "band - lower_band IN (0, 1) AND (component = theirs) IS NOT TRUE"
    )


def _consecutive_block_pairs(key_blocks: DataFrame) -> DataFrame:
    """Pair each block only with the next block that has the same key."""
    window = Window.partitionBy("key").orderBy("band", "own.block")
    lagged = key_blocks.withColumns(
        {"other": F.lag("own").over(window), "lower_band": F.lag("band").over(window)}
    )
    return lagged.filter("band - lower_band IN (0, 1)")


def _build_tiles(block_pairs: DataFrame) -> DataFrame:
    """Return the blocks of each ``(left, part)`` tile; ``is_right`` marks the right side of the comparison."""
    pairs = block_pairs.select(
        F.greatest("own", "other").block.alias("left"),
        F.least("own", "other").alias("right"),
    )
    running_weight = F.sum("right.weight").over(
        Window.partitionBy("left").orderBy("right")
    )
    return (
        pairs.distinct()
        .withColumn("part", F.floor((running_weight - 1) / _BLOCK_VALUES))
        .withColumn("block", F.explode(F.array("left", "right.block")))
        .groupBy("left", "part", "block")
        .agg(F.max(F.col("block") == F.col("right.block")).alias("is_right"))
    )


def _label_matrix_components(
    n_items: int, adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Label each item with the minimum index in its component, given a ``rows`` by ``columns`` adjacency matrix.

    Processes rows in batches and extracts only links between different components, so a dense matrix is never
    expanded into a full edge list.
    """
    labels = np.arange(n_items)
    for start in range(0, len(rows), _MERGE_BATCH_ROWS):
        batch = slice(start, start + _MERGE_BATCH_ROWS)
        src, dst = labels[rows[batch]], labels[columns]
        src_idx, dst_idx = np.nonzero(adjacency[batch] & (src[:, None] != dst))
        labels = label_components(n_items, src[src_idx], dst[dst_idx])[labels]
    return labels


def _compare_tile(tile: pa.Table, compare: Comparison) -> pa.Table:
    tile = tile.sort_by("item")
    items = tile["item"].to_numpy()
    copies = tile["copies"].to_numpy()
    values = tile["values"].combine_chunks()
    is_left = tile["block"].to_numpy() == tile["left"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(tile["is_right"].to_numpy())
    candidate_mask = ~is_left[right, None] | (right[:, None] < left)
    links = compare(values.take(right), values.take(left), candidate_mask)
    n_links = np.zeros(len(tile), np.int64)
    n_links[right] += np.einsum("rl,l->r", links, copies[left])
    n_links[left] += np.einsum("rl,r->l", links, copies[right])
    min_items = items[_label_matrix_components(len(tile), links, right, left)]
    has_links = n_links > 0
    return pa.table(
        {
            "item": items[has_links],
            "least": min_items[has_links],
            "n_links": n_links[has_links],
        }
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.filter("item <> least").select("item", "least").toDF("node", "neighbour")
    )


def compare_in_tiles(
    items: DataFrame,
    keys: DataFrame,
    compare: Comparison,
    block_items: int,
    count_links: bool = True,
) -> DataFrame:
    """Compare at least every pair sharing a key that is ``leading`` for the item in the lower or same band.

    ``items`` is a materialized table of ``(item, copies, band, size, values)``, where ``size`` is the number of
    values. ``keys`` is a materialized table of ``(item, key, leading)``. Returns ``(item, least, n_links)`` per
    tile and linked item.

    The number of links in a near-duplicate cluster is quadratic in its size, as is the cost of counting them. If
    ``count_links`` is false, only consecutive blocks of a large cluster are compared first, and items connected by
    that pass are not compared again. The components are the same, but ``n_links`` is not meaningful.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        links = _compare_tile(tile, compare)
        if tile.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        return links

    def compare_block_pairs(blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        assigned = items.select("item", "copies", "values").join(
            blocks.select("item", "block"), "item"
        )
        tiles = assigned.join(_build_tiles(block_pairs), "block").groupBy(
            "left", "part"
        )
        return scratch_table(
            tiles.applyInArrow(
                compare_tile, "item bigint, least bigint, n_links bigint"
            )
        )

    blocks = _build_blocks(items.join(_find_anchors(keys), "item"), block_items)
    split_blocks = blocks.filter("parts > 1")
    if count_links or split_blocks.isEmpty():
        return compare_block_pairs(
            blocks, _all_block_pairs(_map_keys_to_blocks(blocks, keys))
        )
    initial_links = compare_block_pairs(
        split_blocks, _consecutive_block_pairs(_map_keys_to_blocks(split_blocks, keys))
    )
    components = _find_components(initial_links).toDF("item", "component")
    blocks = _build_blocks(
        blocks.drop("component").join(components, "item", "left"), block_items
    )
    return initial_links.union(
        compare_block_pairs(blocks, _all_block_pairs(_map_keys_to_blocks(blocks, keys)))
    )


def with_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to the output of ``with_representatives``, given its items' links."""
    components = _find_components(links)
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    item_components = (
        lookup_join(components, component_ids, ["component"], "inner")
        .select(F.col("node").alias("item"), "component_id")
        .join(links.groupBy("item").agg(F.sum("n_links").alias("n_links")), "item")
    )
    return lookup_join(members, item_components, ["item"]).withColumns(
        {
            "component_id": F.coalesce("component_id", "item"),
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
        }
    )

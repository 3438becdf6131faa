"""Per-partition functions for one iteration of a graph algorithm. Spark merges the partial results."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNREACHED = np.iinfo(np.int64).max // 2


def _index_edges(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the edges, returning the distinct nodes and each edge's source and destination indices."""
    encoded = pa.concat_arrays(
        edges["node"].chunks + edges["neighbour"].chunks
    ).dictionary_encode()
    src, dst = np.split(encoded.indices.to_numpy(), 2)
    return encoded.dictionary, src, dst


def local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` with the lowest-ranked node it is connected to within this partition."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, src, dst = _index_edges(edges)
    rank = np.empty(len(nodes), np.int64)
    rank[src], rank[dst] = (
        edges["node_rank"].to_numpy(),
        edges["neighbour_rank"].to_numpy(),
    )
    rank_order = np.argsort(rank)
    inverse_order = np.argsort(rank_order)
    src, dst = inverse_order[src], inverse_order[dst]

    leader = np.arange(len(nodes))
    while (leader[src] != leader[dst]).any():
        np.minimum.at(
            leader,
            np.maximum(leader[src], leader[dst]),
            np.minimum(leader[src], leader[dst]),
        )
        while (leader[leader] != leader).any():
            leader = leader[leader]
    unique_src = np.unique(src)
    yield pa.record_batch(
        {
            "node": nodes.take(rank_order[unique_src]),
            "component": nodes.take(rank_order[leader[unique_src]]),
        }
    )


def _relax_edges(
    n_nodes: int,
    src: np.ndarray,
    dst: np.ndarray,
    weights: np.ndarray,
    src_costs: pa.ChunkedArray,
) -> np.ndarray:
    """Starting from ``src_costs``, relax the frontier's outgoing edges until convergence. ``src`` must be sorted."""
    cost = np.full(n_nodes, _UNREACHED)
    cost[src] = src_costs.fill_null(_UNREACHED).to_numpy()
    offsets = np.searchsorted(src, np.arange(n_nodes + 1))
    frontier = np.flatnonzero(cost < _UNREACHED)
    while len(frontier):
        degrees = offsets[frontier + 1] - offsets[frontier]
        edges = np.repeat(
            offsets[frontier + 1] - degrees.cumsum(), degrees
        ) + np.arange(degrees.sum())
        improving_edges = edges[cost[src[edges]] + weights[edges] < cost[dst[edges]]]
        np.minimum.at(
            cost,
            dst[improving_edges],
            cost[src[improving_edges]] + weights[improving_edges],
        )
        frontier = np.unique(dst[improving_edges])
    return cost


def local_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend the shortest known paths along the edges of this partition."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, src, dst = _index_edges(edges)
    src_order = np.argsort(src)
    edges = edges.take(src_order)
    src = src[src_order]
    dst = dst[src_order]
    weights = edges["step"].to_numpy()
    length = _relax_edges(len(nodes), src, dst, weights, edges["length"])
    legs = _relax_edges(len(nodes), src, dst, np.ones_like(weights), edges["legs"])
    reached = np.flatnonzero(legs < _UNREACHED)
    yield pa.record_batch(
        {"node": nodes.take(reached), "length": length[reached], "legs": legs[reached]}
    )

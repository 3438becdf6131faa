"""Near-duplicate vector detection using iterative quantisation and multi-index hashing.

1. Identical vectors are deduplicated. A sample of the distinct ones trains rotations that give balanced binary codes.
2. Each part of a code is the key of one hash table (Norouzi, Punjani and Fleet, 2012). Only codes are shuffled to
   the buckets, where those within a Hamming radius become candidates. Part length grows with the number of vectors
   to keep buckets small.
3. Candidates are verified in tiles using their original vectors. Oversized buckets skip the Hamming filter, so all
   their items become candidates.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm import corpus, tiles
from milepost.llm.kernels.arrays import (
    flatten_lists,
    label_components,
    list_array,
    split_batches,
)
from milepost.llm.kernels.memory import releasing_memory
from milepost.llm.kernels.quantisation import (
    Quantiser,
    fit_quantiser,
    to_normalized_matrix,
)
from milepost.operators.joins import lookup_join
from milepost.operators.lineage import scratch_scope, scratch_table

_SLICE_VALUES = 1 << 18
_MIN_PART_BITS = 8
_TARGET_BUCKET_SIZE = 128


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``id``, with null ``values`` and ``fingerprint`` unless the vector is finite and non-zero."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(half), "values").alias(half) for half in ("high", "low"))
    )
    return (
        embeddings.select(
            F.col("vec_id").cast("bigint").alias("id"), valid_vector.alias("values")
        )
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("values").alias("values"))
        .withColumn("fingerprint", F.when(F.col("values").isNotNull(), fingerprint))
    )


def _fit_quantiser_on_sample(
    items: DataFrame, n_items: int, threshold: float, recall: float, sample_size: int
) -> Quantiser:
    sample_key = F.pmod(F.xxhash64("item"), F.lit(n_items))
    sampled_items = (
        items.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "item")
        .limit(sample_size)
    )
    sample = sampled_items.select("values").toArrow()["values"].combine_chunks()
    most_common_dim = np.bincount(sample.value_lengths()).argmax()
    part_bits = max(_MIN_PART_BITS, math.ceil(math.log2(n_items / _TARGET_BUCKET_SIZE)))
    return fit_quantiser(
        to_normalized_matrix(sample, most_common_dim), part_bits, threshold, recall
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _cluster_by_hamming_distance(bucket: pa.Table, radius: int) -> pa.Table:
    """Group a bucket's items into connected components, linking codes within the Hamming ``radius``.

    Each item's ``key`` is the smallest item in its component. Singletons are dropped.
    """
    bucket = bucket.sort_by("item")
    items = bucket["item"].to_numpy()
    distances = np.zeros((len(items), len(items)), np.uint16)
    for words in (
        flatten_lists(bucket["code"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(items), -1)
        .T
    ):
        distances += np.bitwise_count(words[:, None] ^ words)
    within_radius = distances <= radius
    keys = items[label_components(len(items), *np.nonzero(within_radius))]
    has_neighbour = within_radius.sum(axis=1) > 1
    return pa.table({"item": items[has_neighbour], "key": keys[has_neighbour]})


def _generate_candidate_keys(
    items: DataFrame, quantiser: Quantiser, block_items: int
) -> DataFrame:
    """Generate blocking keys for the tiled comparison. Candidates found through the hash tables share a key."""
    broadcast_quantiser = corpus.broadcast_model(items.sparkSession, quantiser)
    radius = quantiser.radius

    @releasing_memory
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, _SLICE_VALUES, max_rows=2048, column="values"
        ):
            codes, parts = map(
                _matrix_to_list_array, broadcast_quantiser.value.encode(batch["values"])
            )
            yield pa.record_batch(
                {"item": batch["item"], "code": codes, "parts": parts}
            )

    with scratch_scope() as persist_result:
        schema = "item bigint, code array<bigint>, parts array<bigint>"
        entries = (
            scratch_table(
                items.select("item", "values").mapInArrow(encode_batches, schema)
            )
            .select("item", "code", F.posexplode("parts").alias("table", "part"))
            .select("item", "code", F.xxhash64("table", "part").alias("key"))
        )
        hot_keys = scratch_table(
            entries.groupBy("key")
            .count()
            .filter(F.col("count") > block_items)
            .select("key")
        )
        hamming_candidates = (
            lookup_join(entries, hot_keys, ["key"], "left_anti")
            .groupBy("key")
            .applyInArrow(
                lambda bucket: _cluster_by_hamming_distance(bucket, radius),
                "item bigint, key bigint",
            )
        )
        hot_key_candidates = lookup_join(
            entries, hot_keys, ["key"], "left_semi"
        ).select("item", "key")
        return persist_result(
            hamming_candidates.union(hot_key_candidates)
            .distinct()
            .withColumn("leading", F.lit(True))
        )


def _cosine_match_mask(
    left: pa.Array, right: pa.Array, wanted: np.ndarray, threshold: float
) -> np.ndarray:
    dim = len(left[0])
    return wanted & (
        to_normalized_matrix(left, dim) @ to_normalized_matrix(right, dim).T
        >= threshold
    )


def cluster_by_similarity(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.98,
    sample_size: int = 8192,
    block_items: int = tiles.BLOCK_ITEMS,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows by linking pairs found to have cosine similarity of at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors linked directly), ``component_id``
    (the smallest id in its connected component) and ``kept`` (true for that id). Every link is verified in double
    precision. The approximate index is fitted on at most ``sample_size`` distinct vectors but covers all of them. It
    is sized to achieve ``recall`` for pairs exactly at the threshold, and higher recall for more similar pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are vectors
    of different dimensions. Rows with a null id are dropped. For duplicate ids, the vector that sorts last is used.
    """
    if not 0 < threshold <= 1 or sample_size < 100:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the sample at least 100 vectors"
        )
    with corpus.in_steps(embeddings.sparkSession) as persist_result:
        vectors = scratch_table(
            _prepare_vectors(embeddings).withColumn("size", F.size("values"))
        )
        members = scratch_table(
            tiles.with_representatives(vectors.select("id", "fingerprint"))
        )
        distinct_vectors = vectors.join(
            members.filter("id = item AND fingerprint IS NOT NULL"), "id"
        )
        # Different dimensions get non-adjacent bands, so they are never compared in the same tile.
        items = scratch_table(
            distinct_vectors.selectExpr(
                "item", "copies", "size", "2 * size AS band", "`values`"
            )
        )
        n_items = items.count()
        if n_items > 1:
            keys = _generate_candidate_keys(
                items,
                _fit_quantiser_on_sample(
                    items, n_items, threshold, recall, sample_size
                ),
                block_items,
            )
        else:
            keys = items.selectExpr("item", "item AS key", "true AS leading")
        links = tiles.compare_in_tiles(
            items, keys, partial(_cosine_match_mask, threshold=threshold), block_items
        )
        clusters = tiles.with_components(members, links)
        return persist_result(
            clusters.selectExpr(
                "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
            )
        )


def _count_links(vectors: DataFrame, queries: pa.Table, threshold: float) -> int:
    broadcast_queries = corpus.broadcast_model(vectors.sparkSession, queries)

    @releasing_memory
    def count_batch_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, _SLICE_VALUES, max_rows=1024, column="values"
        ):
            for query_batch in filter(len, broadcast_queries.value.to_batches()):
                non_self_mask = (
                    batch["id"].to_numpy()[:, None] != query_batch["id"].to_numpy()
                )
                links = _cosine_match_mask(
                    batch["values"], query_batch["values"], non_self_mask, threshold
                )
                yield pa.record_batch({"n": [links.sum()]})

    return (
        vectors.mapInArrow(count_batch_links, "n bigint").agg(F.sum("n")).first()[0]
        or 0
    )


def measure_recall(
    embeddings: DataFrame,
    clusters: DataFrame,
    threshold: float = 0.95,
    sample_every: int = 50,
    block_queries: int = 4096,
) -> float | None:
    """Measure the link recall of ``clusters``, using vectors whose id is divisible by ``sample_every`` as queries.

    The ground truth is a brute-force comparison against all vectors, with about ``block_queries`` queries per scan.
    Returns None if the queries have no true links.
    """
    with corpus.in_steps(embeddings.sparkSession):
        vectors = scratch_table(
            _prepare_vectors(embeddings)
            .filter("fingerprint IS NOT NULL")
            .select("id", "values")
        )
        queries = vectors.filter(F.col("id") % sample_every == 0)
        n_true = 0
        for dim, n_queries in queries.groupBy(F.size("values")).count().collect():
            has_same_dim, n_blocks = F.size("values") == dim, -(
                -n_queries // block_queries
            )
            for block in range(n_blocks):
                query_block = queries.filter(
                    has_same_dim & (F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block)
                )
                n_true += _count_links(
                    vectors.filter(has_same_dim),
                    query_block.toArrow().combine_chunks(),
                    threshold,
                )
    n_found = (
        clusters.filter(F.col("vec_id") % sample_every == 0)
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return n_found / n_true if n_true else None

"""An exact Jaccard self-join on word shingles, in size-banded tiles with bitmap signatures.

1. A single scan shingles all texts and prunes documents that share too few shingles with the rest of the corpus.
2. Identical sets are deduplicated. Each set's shingles are ordered from rare to common, and the prefix filter
   (Xiao, Wang, Lin and Yu, 2008) determines which blocks of sets must be compared in a tile. Boilerplate sorts last
   in that order, so it generates no candidate pairs.
3. Within a tile, bitmap signatures bound each overlap before the sorted sets are intersected.

No step introduces false negatives. Shingles are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm import corpus, tiles
from milepost.llm.kernels.arrays import (
    list_array,
    mix64,
    split_batches,
    null_padded_batch,
    to_offsets,
)
from milepost.llm.kernels.memory import releasing_memory
from milepost.llm.kernels.shingles import build_shingle_sets, similar_sets
from milepost.llm.recurrence import (
    BLOCK_SCHEMA,
    build_blocks,
    aggregate_recurring_entries,
)
from milepost.operators.joins import bloom_lookup_join
from milepost.operators.lineage import scratch_scope, scratch_table

_SLICE_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 24 << 20
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("owner", "<i8")])
_SCAN_SCHEMA = pa.schema(
    [
        *BLOCK_SCHEMA,
        ("id", pa.int64()),
        ("size", pa.int64()),
        ("fingerprint", pa.binary()),
    ]
)
# Screening checks for this fraction of the overlap required for a link. A higher value would prune more documents
# at the cost of shuffling more shingles.
_SCREENING_FRACTION = Fraction(1, 4)


def _compute_fingerprints(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ],
        pa.binary(),
    )


def _ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _screen_documents(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per document with ``id``, ``size``, ``fingerprint`` and ``promising``, which flags candidates.

    If two sets share at least m shingles, the first k of these in hash order are among the first n - m + k shingles
    of each set, where n is its size. Only that prefix is shuffled, and a candidate needs k recurring shingles in it.
    """
    n_buckets = corpus.estimate_bucket_count(texts, "text", _TEXT_BYTES_PER_BUCKET)

    @releasing_memory
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            sets = build_shingle_sets(batch["text"], width)
            sizes = np.array([len(shingles) for shingles in sets])
            yield null_padded_batch(
                _SCAN_SCHEMA,
                id=batch["doc_id"],
                size=sizes,
                fingerprint=_compute_fingerprints(sets),
            )
            min_overlaps = _ceil_fraction(threshold, sizes)
            prefix_lengths = (
                sizes - min_overlaps + _ceil_fraction(_SCREENING_FRACTION, min_overlaps)
            )
            prefix_shingles = np.concatenate(
                [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
            )
            entries = np.empty(len(prefix_shingles), _ENTRY_DTYPE)
            entries["owner"] = np.repeat(batch["doc_id"].to_numpy(), prefix_lengths)
            yield from build_blocks(
                mix64(prefix_shingles.view(np.uint64)), entries, n_buckets, _SCAN_SCHEMA
            )

    def count_by_doc(entries: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(entries["owner"], return_counts=True)),
            names=["id", "n_recurring"],
        )

    with scratch_scope() as persist_result:
        scanned = scratch_table(
            texts.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))
        )
        counts = aggregate_recurring_entries(
            scanned,
            _ENTRY_DTYPE,
            n_buckets,
            count_by_doc,
            "id bigint, n_recurring bigint",
        )
        sets = (
            scanned.where("id IS NOT NULL")
            .groupBy("id")
            .agg(F.max(F.struct("size", "fingerprint")).alias("set"))
        )
        min_fraction = threshold * _SCREENING_FRACTION
        is_candidate = (
            F.col("n_recurring") * min_fraction.denominator
            >= F.col("set.size") * min_fraction.numerator
        )
        return persist_result(
            sets.join(counts, "id", "left").select(
                "id", "set.*", is_candidate.alias("promising")
            )
        )


def _build_candidate_sets(
    texts: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build the distinct shingle sets that passed screening, as items for the tiled comparison."""

    @releasing_memory
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            sets = build_shingle_sets(batch["text"], width)
            values = list_array(
                np.concatenate(sets), to_offsets([len(shingles) for shingles in sets])
            )
            matches_fingerprint = pc.equal(
                _compute_fingerprints(sets), batch["fingerprint"]
            )
            yield batch.select(["item", "copies", "size"]).append_column(
                "values", values
            ).filter(matches_fingerprint)

    candidates = members.where("promising AND id = item").select(
        "item", "copies", "size", "fingerprint"
    )
    # Bands are slightly wider than the maximum size ratio of linked sets, so rounding cannot put them two bands apart.
    band = F.floor(F.log("size") / math.log(1.01 / threshold))
    return (
        bloom_lookup_join(texts.toDF("item", "text"), candidates, ["item"], "inner")
        .mapInArrow(
            shingle_batches,
            "item bigint, copies bigint, size bigint, values array<bigint>",
        )
        .dropDuplicates(["item"])
        .withColumn("band", band)
    )


def _build_prefix_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: enough of its rarest shared shingles that the prefixes of linked sets must overlap.

    The smaller set of a pair (either, if equal) needs a larger relative overlap, so its ``leading`` shingles suffice.
    """
    numerator, denominator = threshold.as_integer_ratio()
    shingles = sets.select("item", "size", F.explode("values").alias("key"))
    frequency_rank = (
        F.row_number()
        .over(Window.partitionBy("item").orderBy(F.desc("count"), "key"))
        .cast("bigint")
    )
    is_leading = (
        F.col("place") * (numerator + denominator) >= F.col("size") * 2 * numerator
    )
    with scratch_scope() as persist_result:
        shared_shingles = scratch_table(
            shingles.groupBy("key").count().where("count > 1")
        )
        return persist_result(
            shingles.join(shared_shingles, "key")
            .withColumn("place", frequency_rank)
            .where(F.col("place") * denominator >= F.col("size") * numerator)
            .select("item", "key", is_leading.alias("leading"))
        )


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_items: int = tiles.BLOCK_ITEMS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``n_links`` (the number of other documents linked directly). If ``count_links`` is false, ``n_links`` is
    omitted and very large near-duplicate clusters take roughly linear time.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text of fewer than ``width`` words is one shingle; a
    null or wordless text has none and is never linked. Texts are never truncated. Rows with a null id are dropped.
    For duplicate ids, the largest shingle set is used.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and a threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = corpus.select_texts(docs).where("doc_id IS NOT NULL")
    with corpus.in_steps(docs.sparkSession) as persist_result:
        members = scratch_table(
            tiles.with_representatives(_screen_documents(texts, width, ratio))
        )
        sets = scratch_table(_build_candidate_sets(texts, members, width, ratio))
        compare = partial(similar_sets, threshold=ratio)
        links = tiles.compare_in_tiles(
            sets, _build_prefix_keys(sets, ratio), compare, block_items, count_links
        )
        clusters = tiles.with_components(members, links).withColumnsRenamed(
            {"id": "doc_id", "size": "n_shingles"}
        )
        return persist_result(
            clusters.select(
                "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each ``similarity_classes`` cluster.

    If several rows share that id, one with the longest text is kept. Rows with a null id are always kept.
    """
    doc_id = F.col("doc_id").cast("bigint")
    near_duplicates = similarity_classes(
        docs, width, threshold, count_links=False
    ).where("doc_id <> component_id")
    deduplicated = corpus.exclude_by_keys(
        docs, doc_id, near_duplicates.select("doc_id")
    )
    duplicate_ids = scratch_table(
        docs.groupBy(doc_id.alias("key"))
        .count()
        .where("count > 1")
        .select("key")
        .dropna()
    )
    if duplicate_ids.isEmpty():
        return deduplicated
    longest_doc = F.max_by(
        F.struct("*"), F.struct(F.length("text"), corpus.row_hash())
    ).alias("document")
    longest_per_id = (
        corpus.only(deduplicated, doc_id, duplicate_ids)
        .groupBy(doc_id)
        .agg(longest_doc)
    )
    return corpus.exclude_by_keys(deduplicated, doc_id, duplicate_ids).union(
        longest_per_id.select("document.*")
    )

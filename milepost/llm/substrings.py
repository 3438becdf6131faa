"""Removes long repeated substrings, using suffix indexes that are built column by column.

A single index over the whole corpus would need one iteration per byte of the longest document. Instead, texts are
split into short overlapping pieces, keyed so that identical windows fall in pieces with the same key, and the pieces
are partitioned by key into many small collections:

1. A single scan computes a key for every window. Segments whose keys are unique cannot repeat and are not shuffled.
2. The remaining segments are split into pieces, using one copy of each duplicate text. If a key has too many distinct
   pieces, they are split again with longer seeds, up to the full window length.
3. Pieces are deduplicated. The common prefixes in each collection identify the windows that repeat exactly.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.folders import Folder
from milepost.llm import corpus
from milepost.llm.kernels.arrays import (
    flatten_strings,
    list_array,
    run_offsets,
    split_batches,
    null_padded_batch,
)
from milepost.llm.kernels.burrows_wheeler import TextCollection, build_indexes
from milepost.llm.kernels.memory import releasing_memory
from milepost.llm.kernels.minimisers import compute_window_runs
from milepost.llm.recurrence import (
    BLOCK_SCHEMA,
    build_blocks,
    aggregate_recurring_entries,
)
from milepost.operators.joins import lookup_join, bloom_lookup_join
from milepost.operators.lineage import (
    create_scratch_folder,
    scratch_scope,
    scratch_table,
)

_SLICE_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 96 << 20
_PIECE_BYTES_PER_TASK = 24 << 20
_COLLECTION_BYTES = 56 << 10
_MAX_BYTES_PER_KEY = 1 << 20
_ENTRY_DTYPE = np.dtype(
    [("key", "<u4"), ("owner", "<i8"), ("start", "<u4"), ("n_windows", "<u2")]
)
_SCAN_SCHEMA = pa.schema(
    [
        *BLOCK_SCHEMA,
        ("owner", pa.int64()),
        ("digest", pa.binary()),
        ("n_bytes", pa.int64()),
    ]
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def _digest(column: str) -> Column:
    """Return the first 128 bits of the column's SHA-256."""
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))


def _seed_lengths(window: int) -> list[int]:
    """Return ascending seed lengths. The shortest yields few pieces; the longest gives distinct windows distinct keys."""
    return sorted(
        {
            1 << max(window.bit_length() - 2, 0),
            window - window // 6,
            window - window // 50,
            window,
        }
    )


def _merge_sorted_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct groups and a list of merged spans for each. Spans must be sorted by group and start."""
    offsets = run_offsets(groups)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    spans = pa.StructArray.from_arrays(
        [starts[bounds[:-1]], np.maximum.reduceat(ends, bounds[:-1])], ["start", "end"]
    )
    return groups[offsets[:-1]], list_array(spans, np.searchsorted(bounds, offsets))


def _screen_documents(texts: DataFrame, window: int) -> DataFrame:
    """Find distinct texts that may contain repeats: ``digest``, ``n_bytes``, ``copies``, one ``owner`` and ``spans``."""
    n_buckets = corpus.estimate_bucket_count(texts, "text", _TEXT_BYTES_PER_BUCKET)

    @releasing_memory
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            data, offsets = flatten_strings(batch["text"])
            yield null_padded_batch(
                _SCAN_SCHEMA,
                owner=batch["owner"],
                digest=batch["digest"],
                n_bytes=np.diff(offsets),
            )
            runs = compute_window_runs(data, offsets, window, _seed_lengths(window)[0])
            rows = np.searchsorted(offsets, runs.starts, "right") - 1
            entries = np.empty(len(rows), _ENTRY_DTYPE)
            entries["owner"] = batch["owner"].to_numpy()[rows]
            entries["start"], entries["n_windows"] = (
                runs.starts - offsets[rows],
                runs.n_windows,
            )
            # A periodic run may repeat within itself, so emit it twice.
            run_indices = np.repeat(np.arange(len(rows)), 1 + runs.periodic)
            yield from build_blocks(
                runs.keys[run_indices],
                entries.take(run_indices),
                n_buckets,
                _SCAN_SCHEMA,
            )

    def build_spans(entries: np.ndarray) -> pa.RecordBatch:
        entries = entries.take(np.lexsort([entries["start"], entries["owner"]]))
        starts = entries["start"].astype(np.int64)
        owners, spans = _merge_sorted_spans(
            entries["owner"], starts, starts + entries["n_windows"] + window - 1
        )
        return pa.record_batch({"owner": owners, "spans": spans})

    with scratch_scope() as persist_result:
        scanned = scratch_table(
            texts.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))
        )
        candidate_spans = aggregate_recurring_entries(
            scanned,
            _ENTRY_DTYPE,
            n_buckets,
            build_spans,
            f"owner bigint, spans {_SPANS_TYPE}",
        )
        distinct_texts = (
            scanned.where(F.col("n_bytes") >= window)
            .groupBy("digest", "n_bytes")
            .agg(F.min("owner").alias("owner"), F.count("*").alias("copies"))
        )
        return persist_result(distinct_texts.join(candidate_spans, "owner"))


def _split_into_pieces(segments: DataFrame, window: int, seed: int) -> DataFrame:
    """Split ``(digest, offset, bytes)`` segments into pieces, adding the ``key``, ``periodic`` and ``piece`` columns."""

    @releasing_memory
    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES // 4, column="bytes"):
            data, offsets = flatten_strings(batch["bytes"])
            runs = compute_window_runs(data, offsets, window, seed)
            rows = np.searchsorted(offsets, runs.starts, "right") - 1
            buffer, ends = data.tobytes(), runs.starts + runs.n_windows + window - 1
            pieces = [
                buffer[start:end]
                for start, end in zip(runs.starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(rows),
                    "offset": batch["offset"].to_numpy()[rows]
                    + runs.starts
                    - offsets[rows],
                    "bytes": pa.array(pieces, pa.binary()),
                    "key": runs.keys.view(np.int64),
                    "periodic": runs.periodic,
                }
            )

    schema = "digest binary, offset bigint, bytes binary, key bigint, periodic boolean"
    return (
        segments.select("digest", "offset", "bytes")
        .mapInArrow(split_segments, schema)
        .withColumn("piece", _digest("bytes"))
    )


def _build_candidate_pieces(
    texts: DataFrame, candidates: DataFrame, window: int, max_bytes_per_key: int
) -> DataFrame:
    """Split all candidate segments into pieces, with at most ``max_bytes_per_key`` of distinct pieces per key."""
    segments = (
        bloom_lookup_join(texts.select("owner", "text"), candidates, ["owner"], "inner")
        .where(F.col("digest") == _digest("text"))
        .select("digest", F.col("text").cast("binary"), F.inline("spans"))
        .selectExpr(
            "digest",
            "start AS offset",
            "substring(text, start + 1, end - start) AS bytes",
        )
    )
    pieces_by_level = []
    for seed in _seed_lengths(window):
        pieces = scratch_table(_split_into_pieces(segments, window, seed))
        counts = pieces.groupBy("key").agg(F.count_distinct("piece").alias("n_pieces"))
        hot_keys = scratch_table(
            counts.where(
                F.col("n_pieces") > max(max_bytes_per_key // window, 1)
            ).select("key")
        )
        if seed == window or hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, pieces_by_level, pieces)
        pieces_by_level.append(lookup_join(pieces, hot_keys, ["key"], "left_anti"))
        segments = lookup_join(pieces, hot_keys, ["key"], "left_semi")


def _search_collections(
    pieces: pa.Table, window: int, folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in ``pieces``, which must be distinct and sorted by key."""
    data, offsets = flatten_strings(pieces["bytes"].combine_chunks())
    piece_ids = pieces["piece"].combine_chunks()
    key_offsets = run_offsets(pieces["key"].to_numpy())
    bounds = key_offsets[run_offsets(offsets[key_offsets[:-1]] // _COLLECTION_BYTES)]
    collections = [
        TextCollection(data, offsets[start : end + 1], window)
        for start, end in pairwise(bounds)
    ]
    for index, collection in zip(build_indexes(collections, folder_uri), collections):
        positions = collection.repeated_positions(*index)
        rows = np.searchsorted(offsets, positions, "right") - 1
        rows, spans = _merge_sorted_spans(
            rows, positions - offsets[rows], positions - offsets[rows] + window
        )
        yield pa.record_batch({"piece": piece_ids.take(rows), "spans": spans})


def _find_repeats_in_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Return ``piece`` and ``spans`` for the distinct pieces that contain a repeated window."""
    spark = pieces.sparkSession
    folder_uri = Folder(spark, create_scratch_folder(spark, "columns")).uri
    n_partitions = corpus.estimate_bucket_count(pieces, "bytes", _PIECE_BYTES_PER_TASK)

    @releasing_memory
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(filter(len, batches))):
            return
        table = pa.Table.from_batches(batches).sort_by("key")
        duplicates = np.flatnonzero(table["count"].to_numpy() > 1)
        _, full_spans = _merge_sorted_spans(
            duplicates,
            np.zeros_like(duplicates),
            table["n_bytes"].to_numpy()[duplicates],
        )
        yield pa.record_batch(
            {
                "piece": table["piece"].combine_chunks().take(duplicates),
                "spans": full_spans,
            }
        )
        key_counts = np.diff(run_offsets(table["key"].to_numpy()))
        table = table.filter(
            np.repeat(key_counts > 1, key_counts) | table["periodic"].to_numpy()
        )
        if len(table):
            yield from _search_collections(table, window, folder_uri)

    return (
        pieces.groupBy("key", "piece", "bytes")
        .agg(F.count("*").alias("count"), F.max("periodic").alias("periodic"))
        .withColumn("n_bytes", F.octet_length("bytes").cast("bigint"))
        .repartition(n_partitions, "key")
        .mapInArrow(search_partition, f"piece binary, spans {_SPANS_TYPE}")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, max_bytes_per_key: int
) -> DataFrame:
    """Return ``digest`` and ``spans`` for the distinct texts that contain a repeated window."""
    with corpus.in_steps(texts.sparkSession) as persist_result:
        candidates = _screen_documents(texts, window)
        pieces = _build_candidate_pieces(texts, candidates, window, max_bytes_per_key)
        piece_spans = (
            pieces.select("piece", "digest", "offset")
            .join(_find_repeats_in_pieces(pieces, window), "piece")
            .select("digest", "offset", F.inline("spans"))
            .selectExpr("digest", "offset + start AS start", "offset + end AS end")
        )
        duplicate_text_spans = candidates.where("copies > 1").selectExpr(
            "digest", "0L AS start", "n_bytes AS end"
        )
        return persist_result(
            corpus.merge_spans(piece_spans.union(duplicate_text_spans), "digest")
        )


@releasing_memory
def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        cleaned_texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            bounds = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield batch.drop_columns("text").append_column(
            "kept", pa.array(cleaned_texts, pa.binary())
        )


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, max_bytes_per_key: int = _MAX_BYTES_PER_KEY
) -> DataFrame:
    """Remove every substring of at least ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte
    offsets, and the remaining bytes as ``kept``. Span boundaries may split a multi-byte character. All occurrences
    are removed, including overlapping ones, and matches never cross document boundaries. Keys with more than
    ``max_bytes_per_key`` of distinct pieces are split, which does not affect the result.

    Null texts are treated as empty, and long texts are never truncated. Ids do not affect matching: rows with a null
    id are processed normally, and a duplicate row counts as another occurrence of its text.
    """
    if not 1 <= window <= 10_000:
        raise ValueError("the window must have 1 to 10000 bytes")
    texts = corpus.select_texts(docs, corpus.row_hash().alias("owner")).withColumn(
        "digest", _digest("text")
    )
    repeats = _find_repeated_spans(texts.drop("doc_id"), window, max_bytes_per_key)
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return (
        bloom_lookup_join(texts.drop("owner"), repeats, ["digest"])
        .select(
            "doc_id",
            F.octet_length("text").cast("bigint").alias("n_bytes"),
            n_removed.alias("n_removed"),
            spans.alias("spans"),
            F.col("text").cast("binary"),
        )
        .mapInArrow(
            _remove_spans,
            f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {_SPANS_TYPE}, kept binary",
        )
    )

"""Finds hashes that occur more than once in a corpus and maps them back to the documents that contain them.

A corpus has about as many hashes as words, so they are shuffled in packed blocks rather than one Spark row each.
An entry is a numpy record with an ``owner`` (its document), a 32-bit ``key`` and any payload the caller needs.
The bucket id encodes additional bits of the hash, and the bucket count scales with the corpus. At any corpus size,
every recurring hash is therefore reported, with a false positive rate below 0.1%.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm.kernels.arrays import (
    binary_array,
    flatten_strings,
    mix64,
    run_offsets,
    null_padded_batch,
)
from milepost.llm.kernels.memory import releasing_memory

BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "recurs": pa.bool_(), "entries": pa.binary()}
)

_BLOCK_ENTRIES = 256
_THINNED_FROM = 1 << 22


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).astype(np.int32)


def _pack_blocks(
    entries: np.ndarray, buckets: np.ndarray, recurs: bool, schema: pa.Schema
) -> pa.RecordBatch:
    """Pack entries into blocks. The entries must already be sorted by bucket."""
    offsets = np.union1d(
        run_offsets(buckets), np.arange(0, len(entries), _BLOCK_ENTRIES)
    )
    flags = np.full(len(offsets) - 1, recurs)
    return null_padded_batch(
        schema,
        bucket=buckets[offsets[:-1]],
        recurs=flags,
        entries=binary_array(entries, offsets),
    )


def _pack_by_owner(
    entries: np.ndarray, n_buckets: int, schema: pa.Schema = BLOCK_SCHEMA
) -> pa.RecordBatch:
    hashes = mix64(entries["owner"].astype(np.uint64))
    order = np.argsort(hashes)
    entries = entries.take(order)
    # The keys are no longer needed, so zero them for better compression.
    entries["key"] = 0
    return _pack_blocks(
        entries, _assign_buckets(hashes[order], n_buckets), True, schema
    )


def _excess_duplicate_mask(sorted_keys: np.ndarray) -> np.ndarray:
    """Flag the third and later occurrences of each sorted key. Two are enough to detect a duplicate downstream."""
    mask = np.zeros(len(sorted_keys), bool)
    mask[2:] = sorted_keys[2:] == sorted_keys[:-2]
    return mask


def build_blocks(
    hashes: np.ndarray, entries: np.ndarray, n_buckets: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack the entries of a batch of documents into blocks. ``schema`` must include the ``BLOCK_SCHEMA`` fields.

    Each call sends at most two entries per hash to that hash's bucket, so very common hashes do not cause skew.
    """
    order = np.argsort(hashes)
    hashes = hashes[order]
    entries = entries.take(order)
    entries["key"] = hashes.astype(np.uint32)
    is_excess = _excess_duplicate_mask(hashes)
    yield _pack_blocks(
        entries.compress(~is_excess),
        _assign_buckets(hashes[~is_excess], n_buckets),
        False,
        schema,
    )
    yield _pack_by_owner(entries.compress(is_excess), n_buckets, schema)


def _sort_entries_by_key(parts: list[np.ndarray], entry_dtype: np.dtype) -> np.ndarray:
    entries = np.concatenate(parts).view(entry_dtype)
    return entries.take(np.argsort(entries["key"]))


def aggregate_recurring_entries(
    blocks: DataFrame,
    entry_dtype: np.dtype,
    n_buckets: int,
    aggregate_fn: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``aggregate_fn`` to the recurring entries, passing all of an owner's entries in the same call.

    ``blocks`` must be the materialized output of ``build_blocks``: a retried task could route an entry differently
    (by owner instead of by hash, or vice versa).
    """

    @releasing_memory
    def find_recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.empty(0, np.uint8)]
        limit = _THINNED_FROM
        for batch in batches:
            parts.append(flatten_strings(batch["entries"])[0])
            if sum(map(len, parts)) > limit * entry_dtype.itemsize:
                entries = _sort_entries_by_key(parts, entry_dtype)
                is_excess = _excess_duplicate_mask(entries["key"])
                yield _pack_by_owner(entries.compress(is_excess), n_buckets)
                parts = [entries.compress(~is_excess).view(np.uint8)]
                limit = max(limit, 2 * np.count_nonzero(~is_excess))
        entries = _sort_entries_by_key(parts, entry_dtype)
        counts = np.diff(run_offsets(entries["key"]))
        yield _pack_by_owner(entries.compress(np.repeat(counts > 1, counts)), n_buckets)

    @releasing_memory
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if parts := [
            flatten_strings(batch["entries"])[0] for batch in batches if len(batch)
        ]:
            yield aggregate_fn(np.concatenate(parts).view(entry_dtype))

    blocks = blocks.select(*BLOCK_SCHEMA.names)
    recurring = (
        blocks.filter("NOT recurs")
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(find_recurring, blocks.schema)
    )
    return (
        recurring.union(blocks.filter("recurs"))
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(aggregate_partition, schema)
    )

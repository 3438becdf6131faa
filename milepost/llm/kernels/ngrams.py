"""Counting and ranking of within-word character n-grams, represented as 32-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.kernels.arrays import (
    flatten_strings,
    concat_ranges,
    run_offsets,
    to_offsets,
)

# Ranking packs row, count and hash into one 64-bit sort key. These limits ensure that counts fit in the bits not
# used by the row index. A longer text gets its own batch, where all 32 bits are available for counts.
SLICE_BYTES = 1 << 16
SLICE_ROWS = 1 << 10

_CHUNK_SIZE = 1 << 18
_HASH_MULTIPLIER = 0x9E3779B1
_LOW_32_MASK = 0xFFFFFFFF


def letter_table() -> np.ndarray:
    """Return a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(0x110000, dtype="<u4")
    return code_points * np.strings.isalpha(code_points.view("<U1"))


def merge_counts(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts by key, returning the sorted distinct keys and their totals."""
    distinct_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct_keys, np.bincount(inverse, np.concatenate(counts)).astype(np.int64)


def _count_chunk(
    letters: np.ndarray, rows: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams starting in the first ``_CHUNK_SIZE`` positions. Either end may be a word separator."""
    is_letter = letters > 0
    hashes = letters
    in_word = is_letter
    keys_by_length = []
    for length in range(1, max_n + 1):
        if length > 1:
            hashes = (hashes[:-1] + 1) * _HASH_MULTIPLIER + letters[length - 1 :]
            in_word = (
                is_letter[:-1] | is_letter[1:]
                if length == 2
                else in_word[:-1] & is_letter[length - 2 : -1]
            )
        keys_by_length.append(
            (rows[: len(hashes)] | hashes).compress(in_word[:_CHUNK_SIZE])
        )
    keys = np.concatenate(keys_by_length)
    keys.sort()
    runs = run_offsets(keys)
    return keys[runs[:-1]], np.diff(runs)


def count_ngrams(
    texts: pa.Array, rows: np.ndarray, letters: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ``row << 32 | hash`` keys and their counts. Each text must begin and end with a space."""
    texts = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        str(flatten_strings(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    offsets = to_offsets(pc.utf8_length(texts).to_numpy())
    shifted_rows = rows.astype(np.uint64) << 32
    totals = None
    for start in range(0, len(code_points), _CHUNK_SIZE):
        end = start + _CHUNK_SIZE + max_n - 1
        chunk_rows = np.repeat(shifted_rows, np.diff(np.clip(offsets, start, end)))
        chunk_counts = _count_chunk(
            letters.take(code_points[start:end]), chunk_rows, max_n
        )
        totals = (
            chunk_counts if totals is None else merge_counts(*zip(totals, chunk_counts))
        )
    return totals


def top_k_ngrams(
    keys: np.ndarray, counts: np.ndarray, n_rows: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` hashes by descending count, with ties broken by hash, and the number per row."""
    row_offsets = np.searchsorted(keys, np.arange(n_rows + 1, dtype=np.uint64) << 32)
    count_bits = 32 - (n_rows - 1).bit_length()
    inverted_counts = ((1 << count_bits) - 1 - counts).view(np.uint64)
    sort_keys = (keys >> 32 << count_bits | inverted_counts) << 32 | keys & _LOW_32_MASK
    sort_keys.sort()
    sizes = np.minimum(np.diff(row_offsets), k)
    return sort_keys[concat_ranges(row_offsets[:-1], sizes)].astype(np.uint32), sizes

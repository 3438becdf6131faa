"""Word shingles as sorted arrays of 64-bit hashes, compared by Jaccard similarity."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from milepost.llm.kernels.arrays import flatten_lists, mix64, to_offsets

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return (
        hashes[encoded.indices.to_numpy()[non_empty]],
        to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def _hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(words) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for position in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += words[position : position + n_windows]
    return mix64(hashes).view(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words, offsets = _hash_words(texts)
    windows = _hash_windows(words, width)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start < width:
            sets.append(_hash_windows(words[start:end], max(end - start, 1)))
        else:
            shingles = np.sort(windows[start : end - width + 1])
            sets.append(
                np.append(shingles[:-1][shingles[:-1] != shingles[1:]], shingles[-1])
            )
    return sets


def _bitmap_signatures(sets: list[np.ndarray], n_bits: int) -> np.ndarray:
    """Build an XOR bitmap signature for each set, in which every element toggles the bit it hashes to."""
    parities = (
        np.bincount(elements & (n_bits - 1), minlength=n_bits) & 1 for elements in sets
    )
    return np.stack([np.packbits(bits) for bits in parities]).view(np.uint64)


def _intersection_sizes(elements: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the size of the intersection of the sorted array ``elements`` with each array in ``others``."""
    probes = np.concatenate(others)
    is_match = elements.take(np.searchsorted(elements, probes), mode="clip") == probes
    return np.add.reduceat(
        is_match, to_offsets([len(other) for other in others])[:-1], dtype=np.int64
    )


def similar_sets(
    left: pa.Array, right: pa.Array, wanted: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the pairs selected by ``wanted`` whose Jaccard similarity is at least ``threshold``.

    Sets must be non-empty and sorted. Each bit that differs between two signatures implies an element in only one
    of the sets, so the Hamming distance gives an upper bound on the overlap (Sandes, Teodoro and Melo, 2020). Exact
    intersections are computed only for pairs that pass this filter.
    """
    values, offsets = flatten_lists(pa.concat_arrays([left, right]))
    sets = np.split(values, offsets[1:-1])
    sizes = np.diff(offsets)
    signatures = _bitmap_signatures(sets, max(64, 2 << int(sizes.max()).bit_length()))
    right_rows = slice(len(left), None)
    is_similar = np.zeros_like(wanted)
    for row in np.flatnonzero(wanted.any(axis=1)):
        size_sums = sizes[row] + sizes[right_rows]
        min_overlaps = -(
            -size_sums
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        hamming_distances = np.bitwise_count(
            signatures[right_rows] ^ signatures[row]
        ).sum(axis=1, dtype=np.int64)
        candidates = np.flatnonzero(
            wanted[row] & ((size_sums - hamming_distances) // 2 >= min_overlaps)
        )
        if len(candidates):
            overlaps = _intersection_sizes(
                sets[row], [sets[other] for other in (candidates + len(left)).tolist()]
            )
            is_similar[row, candidates] = overlaps >= min_overlaps[candidates]
    return is_similar

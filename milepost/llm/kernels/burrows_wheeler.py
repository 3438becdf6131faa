"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012) for string collections. The rows of a collection
are its sorted suffixes; the BWT stores the symbol preceding each suffix, and the LCP array stores the length of the
prefix it shares with the previous row. Round k inserts every string's suffix of length k. It reads the previous
round's file and writes the next one sequentially, so only one collection's index is in memory at a time.

The cost is quadratic in string length. To reduce it, each symbol packs up to eight bytes, and each text is indexed
once per byte offset within a symbol. This still gives one suffix per byte, in as few as an eighth of the rounds.
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

from milepost.llm.kernels.arrays import concat_ranges, to_offsets

BwtIndex = tuple[np.ndarray, np.ndarray]


class TextCollection:
    """Holds the texts delimited by ``offsets`` in ``data``, along with the construction state of their index.

    Each text must be at least ``window`` bytes long. LCP values are capped at the window length in symbols, and the
    LCP array has one entry per row plus a trailing zero sentinel.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self._width = width = max(width for width in range(1, 9) if window % width == 0)
        self._limit = window // width
        starts = (offsets[:-1, None] + np.arange(width)).ravel()
        lengths = (np.repeat(offsets[1:], width) - starts) // width
        longest_first = np.argsort(-lengths, kind="stable")[
            : np.count_nonzero(lengths >= self._limit)
        ]
        self._starts = starts[longest_first]
        self._lengths = lengths[longest_first]
        self._ends = to_offsets(self._lengths)[1:]
        self._newest_rows = np.arange(len(self._lengths))
        self._n_rows, self.n_rounds = len(self._lengths), int(self._lengths[0])

        # Sort keys pack the symbol into the high half and the row index into the low half.
        self._bits = 16 if self._ends[-1] + len(self._ends) < 1 << 16 else 32
        self._symbol_type, self._key_type = np.dtype(f"uint{self._bits}"), np.dtype(
            f"uint{2 * self._bits}"
        )
        self._prefix_type = np.min_scalar_type(self._limit + 1)
        self._mask = (1 << self._bits) - 1
        padded = np.pad(data[offsets[0] : offsets[-1]], (0, 8))
        words = np.ndarray(len(padded) - 8, "<u8", padded, strides=1)[
            self._positions() - offsets[0]
        ]
        self._symbols = (
            pa.array(words << 8 * (8 - width)).dictionary_encode().indices.to_numpy()
        )
        self._symbols = self._symbols.astype(self._symbol_type)

    def _positions(self) -> np.ndarray:
        """Return the byte offset of each symbol in the data."""
        return np.repeat(self._starts, self._lengths) + self._width * concat_ranges(
            0, self._lengths
        )

    def _column(self, depth: int) -> np.ndarray:
        """Return the symbol preceding each suffix of length ``depth``.

        A suffix that spans its whole string gets the maximum symbol value as a sentinel.
        """
        symbols = np.full(
            np.count_nonzero(self._lengths >= depth), self._mask, self._symbol_type
        )
        n_longer = np.count_nonzero(self._lengths > depth)
        symbols[:n_longer] = self._symbols[self._ends[:n_longer] - depth - 1]
        return symbols

    def _keys(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return symbols.astype(self._key_type) << self._bits | rows.astype(
            self._key_type, copy=False
        )

    def _occurrences(self, bwt: np.ndarray) -> np.ndarray:
        """Return the sorted (symbol, row) keys.

        A key's index is the rank of that row's suffix after prepending the symbol (the LF mapping).
        """
        return np.sort(self._keys(bwt, np.arange(len(bwt), dtype=self._key_type)))

    def _extended_prefixes(
        self, lcp: np.ndarray, start_keys: np.ndarray, end_keys: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each pair of suffixes, given as (symbol, row) keys, after prepending their symbols."""
        pairs = np.flatnonzero(
            (start_keys < end_keys) & (start_keys ^ end_keys <= self._mask)
        )
        # Sort by descending row so that reduceat skips the gaps between ranges.
        pairs = (
            np.sort(self._keys(start_keys[pairs], pairs))[::-1] & self._mask
        ).astype(np.intp)
        bounds = (
            np.stack([start_keys[pairs], end_keys[pairs]], axis=1).ravel() & self._mask
        ).astype(np.intp)
        extended_lcp = np.zeros(len(start_keys), lcp.dtype)
        extended_lcp[pairs] = np.minimum(
            np.minimum.reduceat(lcp[1:], bounds)[::2] + 1, self._limit
        )
        return extended_lcp

    def empty_suffixes(self) -> BwtIndex:
        """Return the initial index, which contains only the empty suffix of each string."""
        return self._column(0), np.zeros(len(self._lengths) + 1, self._prefix_type)

    def read_index(self, stream: pa.NativeFile) -> BwtIndex:
        """Read the index written by the previous round."""
        layout = (
            (self._symbol_type, self._n_rows),
            (self._prefix_type, self._n_rows + 1),
        )
        return tuple(
            np.frombuffer(stream.read(dtype.itemsize * size), dtype)
            for dtype, size in layout
        )

    def insert_column(self, depth: int, bwt: np.ndarray, lcp: np.ndarray) -> BwtIndex:
        """Insert the suffixes of length ``depth`` into the index of all shorter suffixes."""
        if depth > self.n_rounds:
            return bwt, lcp
        symbols = self._column(depth)
        rows = self._newest_rows[: len(symbols)]
        occurrences = self._occurrences(bwt)
        keys = self._keys(bwt[rows], rows)
        ranks = np.searchsorted(occurrences, keys)
        start_keys = np.concatenate([occurrences.take(ranks - 1, mode="clip"), keys])
        end_keys = np.concatenate([keys, occurrences.take(ranks + 1, mode="clip")])
        lcp_with_prev, lcp_with_next = self._extended_prefixes(
            lcp, start_keys, end_keys
        ).reshape(2, -1)

        self._newest_rows = rows = len(self._lengths) + ranks
        self._n_rows += len(rows)
        is_old = np.ones(self._n_rows + 1, bool)
        is_old[rows] = False
        old_rows = np.flatnonzero(is_old)
        new_bwt = np.empty(self._n_rows, bwt.dtype)
        new_lcp = np.empty(len(is_old), lcp.dtype)
        new_bwt[old_rows[:-1]], new_bwt[rows] = bwt, symbols
        new_lcp[old_rows], new_lcp[rows + 1], new_lcp[rows] = (
            lcp,
            lcp_with_next,
            lcp_with_prev,
        )
        return new_bwt, new_lcp

    def repeated_positions(self, bwt: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return the sorted byte offsets of all windows that occur more than once. The index must be complete."""
        is_repeated_row = np.maximum(lcp[:-1], lcp[1:]) >= self._limit
        lf_mapping = np.empty(len(bwt), np.int64)
        lf_mapping[self._occurrences(bwt) & self._mask] = len(
            self._lengths
        ) + np.arange(len(bwt))
        rows = np.arange(len(self._lengths))
        is_repeated = np.empty(len(self._symbols), bool)
        for depth in range(1, self.n_rounds + 1):
            rows = lf_mapping[rows[: np.count_nonzero(self._lengths >= depth)]]
            is_repeated[self._ends[: len(rows)] - depth] = is_repeated_row[rows]
        return np.sort(self._positions()[is_repeated])


def build_indexes(
    collections: list[TextCollection], scratch_uri: str
) -> Iterator[BwtIndex]:
    """Yield the BWT and LCP array of each collection.

    All collections share one file per round to amortise the cost of opening it. File names are unique, so retried
    or speculative tasks don't conflict, and each file is deleted once it has been read.
    """
    filesystem, scratch_dir = fs.FileSystem.from_uri(scratch_uri)

    def write_indexes(indexes: Iterable[BwtIndex]) -> str:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(path, compression=None) as stream:
            for bwt, lcp in indexes:
                stream.write(bwt)
                stream.write(lcp)
        return path

    def consume(path: str) -> Iterator[BwtIndex]:
        with filesystem.open_input_stream(path, compression=None) as stream:
            for collection in collections:
                yield collection.read_index(stream)
        filesystem.delete_file(path)

    path = write_indexes(collection.empty_suffixes() for collection in collections)
    for depth in range(1, max(collection.n_rounds for collection in collections) + 1):
        path = write_indexes(
            collection.insert_column(depth, *index)
            for index, collection in zip(consume(path), collections)
        )
    yield from consume(path)

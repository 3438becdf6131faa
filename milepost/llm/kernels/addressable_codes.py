"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length id encoding with random access.

Each id is split into chunks, least significant bits first. Level 0 stores the first chunk of every id, and each
subsequent level stores the next chunk of the ids that need one. A level's continuation bitmap flags those ids, and
an id's rank (the number of set bits before it) is its index in the next level. A rank directory stores the rank of
every 512th id.

Layout, all little-endian: ``DAC1``; the number of levels (uint32); per level its chunk width and number of chunks
(uint32 each); then per level the bit-packed chunks and, except for the last, the bitmap and the directory (uint32).
"""

import struct
from collections.abc import Callable
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from milepost.llm.kernels.arrays import to_offsets

_MAGIC = b"DAC1"
_RANK_SAMPLE_INTERVAL = 512
_BITS_PER_FLAG = 1 + 32 / _RANK_SAMPLE_INTERVAL
_MAX_LEVELS = 4


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size of the given non-negative ids."""
    n_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    n_ids_by_bit = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << bit) for bit in range(1, n_bits)),
    ]

    def cost(cuts: tuple[int, ...]) -> float:
        return sum(
            n_ids_by_bit[low] * (high - low + (high < n_bits) * _BITS_PER_FLAG)
            for low, high in pairwise(cuts)
        )

    choices = (
        (0, *cuts, n_bits)
        for n_cuts in range(_MAX_LEVELS)
        for cuts in combinations(range(1, n_bits), n_cuts)
    )
    return [high - low for low, high in pairwise(min(choices, key=cost))]


def _packing_layout(width: int) -> list[tuple[int, int, int]]:
    """Return ``(chunk, byte, shift)`` for each chunk/byte overlap when packing eight chunks into ``width`` bytes.

    ``shift`` is the bit offset of the byte relative to the start of the chunk, and may be negative.
    """
    spans = (
        (chunk, range(chunk * width // 8, ((chunk + 1) * width + 7) // 8))
        for chunk in range(8)
    )
    return [
        (chunk, byte, 8 * byte - chunk * width)
        for chunk, byte_range in spans
        for byte in byte_range
    ]


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    groups = np.ascontiguousarray(
        np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8).T
    )
    packed = np.zeros((width, groups.shape[1]), np.uint8)
    for chunk, byte, shift in _packing_layout(width):
        packed[byte] |= (
            groups[chunk] >> shift if shift >= 0 else groups[chunk] << -shift
        ).astype(np.uint8)
    return packed.T.ravel()[: -(-len(chunks) * width // 8)].tobytes()


def _unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % width)).reshape(
        -1, width
    )
    packed = np.ascontiguousarray(packed.T, np.uint32)
    groups = np.zeros((8, packed.shape[1]), np.uint32)
    for chunk, byte, shift in _packing_layout(width):
        groups[chunk] |= packed[byte] << shift if shift >= 0 else packed[byte] >> -shift
    return groups.T.ravel()[:count] & ((1 << width) - 1)


def encode(ids: np.ndarray) -> bytes:
    """Encode non-negative 32-bit ids as directly addressable codes."""
    remaining = ids.astype(np.uint32)
    widths = optimal_chunk_widths(remaining)
    header = [_MAGIC, struct.pack("<I", len(widths))]
    body = []
    for level, width in enumerate(widths, 1):
        header.append(struct.pack("<II", width, len(remaining)))
        body.append(_pack_bits(remaining & ((1 << width) - 1), width))
        if level < len(widths):
            has_next = remaining >= 1 << width
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(has_next) % _RANK_SAMPLE_INTERVAL)),
                bitorder="little",
            )
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _RANK_SAMPLE_INTERVAL // 8)
                .sum(axis=1)
            )
            body += [
                bitmap.tobytes(),
                to_offsets(popcounts)[:-1].astype("<u4").tobytes(),
            ]
            remaining = remaining.compress(has_next) >> width
    return b"".join(header + body)


class _Level(NamedTuple):
    width: int
    n_chunks: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class DacReader:
    """Reads directly addressable codes starting at ``offset``, using a ``read_at(n_bytes, offset)`` callback."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0):
        magic, n_levels = struct.unpack("<4sI", read_at(8, offset))
        if magic != _MAGIC:
            raise ValueError(f"no directly addressable codes at offset {offset}")
        self._read_at, self._levels = read_at, []
        chunks_at = offset + 8 + 8 * n_levels
        for width, n_chunks in struct.iter_unpack(
            "<II", read_at(8 * n_levels, offset + 8)
        ):
            n_blocks = -(-n_chunks // _RANK_SAMPLE_INTERVAL)
            bitmap_at = chunks_at - (-n_chunks * width // 8)
            self._levels.append(
                _Level(
                    width,
                    n_chunks,
                    chunks_at,
                    bitmap_at,
                    bitmap_at + n_blocks * _RANK_SAMPLE_INTERVAL // 8,
                )
            )
            chunks_at = self._levels[-1].directory_at + 4 * n_blocks

    def __len__(self) -> int:
        return self._levels[0].n_chunks

    def _bits(self, offset: int, start_bit: int, n_bits: int) -> int:
        data = self._read_at((start_bit % 8 + n_bits + 7) // 8, offset + start_bit // 8)
        return int.from_bytes(data, "little") >> start_bit % 8 & (1 << n_bits) - 1

    def __getitem__(self, index: int) -> int:
        """Return the id at ``index``, using at most three small reads per level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            value |= (
                self._bits(level.chunks_at, index * level.width, level.width) << shift
            )
            if level is self._levels[-1]:
                break
            block, bit_offset = divmod(index, _RANK_SAMPLE_INTERVAL)
            flags = self._bits(
                level.bitmap_at, block * _RANK_SAMPLE_INTERVAL, bit_offset + 1
            )
            if not flags >> bit_offset:
                break
            index = (
                self._bits(level.directory_at, 32 * block, 32) + flags.bit_count() - 1
            )
            shift = shift + level.width
        return value

    def decode(self) -> np.ndarray:
        """Decode all ids in a single pass from the last level to the first."""
        high_bits = None
        for level in reversed(self._levels):
            packed = self._read_at(level.bitmap_at - level.chunks_at, level.chunks_at)
            values = _unpack_bits(packed, level.width, level.n_chunks)
            if high_bits is not None:
                bitmap = np.frombuffer(
                    self._read_at(
                        level.directory_at - level.bitmap_at, level.bitmap_at
                    ),
                    np.uint8,
                )
                values[
                    np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
                ] |= (high_bits << level.width)
            high_bits = values
        return high_bits

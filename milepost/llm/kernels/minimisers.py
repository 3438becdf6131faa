"""Splits strings into runs of overlapping windows keyed by minimiser, so identical windows always share a key."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from milepost.llm.kernels.arrays import mix64

# Windows per chunk, kept small enough for their hashes to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


class WindowRuns(NamedTuple):
    """Runs of consecutive windows. Only a ``periodic`` run can contain duplicate windows."""

    starts: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray
    periodic: np.ndarray


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span per pass until it reaches ``width``."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    hashes = left * (_BYTE_HASHES[covered.bit_length()] | 1)
    hashes += right
    return hashes


def _compute_chunk_runs(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, window: int, seed_len: int
) -> WindowRuns:
    n_seeds = window - seed_len + 1
    hashes = _rolling_reduce(
        _BYTE_HASHES.take(data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1]),
        seed_len,
        _combine_hashes,
    )
    minimisers = _rolling_reduce(
        hashes, n_seeds, lambda left, right, _: np.minimum(left, right)
    )

    is_run_start = np.ones(len(minimisers) + 1, bool)
    is_run_start[1:-1] = minimisers[1:] != minimisers[:-1]
    # If the minimum hash is unchanged after its seed leaves the window, that seed must be repeated.
    repeats = np.flatnonzero(
        (hashes[: len(minimisers)] == minimisers) & ~is_run_start[1:]
    )
    is_run_start[np.minimum(-(-repeats // n_seeds) * n_seeds, len(minimisers))] = True
    text_bounds = (
        offsets[
            slice(
                *np.searchsorted(
                    offsets, [chunk_start, chunk_start + len(minimisers) + window]
                )
            )
        ]
        - chunk_start
    )
    is_run_start[
        np.clip(
            np.concatenate([text_bounds, text_bounds - window + 1]), 0, len(minimisers)
        )
    ] = True

    bounds = np.flatnonzero(is_run_start)
    periodic = np.diff(np.searchsorted(repeats, bounds)) > 0
    starts = bounds[:-1] + chunk_start
    valid = starts + window <= offsets[np.searchsorted(offsets, starts, "right")]
    return WindowRuns(
        starts[valid],
        np.diff(bounds)[valid],
        mix64(minimisers[bounds[:-1][valid]]),
        periodic[valid],
    )


def compute_window_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, seed_len: int
) -> WindowRuns:
    """Assign every ``window``-byte substring of each string to exactly one run, keyed by its minimiser.

    The minimiser is the smallest hash among a window's seeds, its ``seed_len``-byte substrings. Adjacent windows
    usually share it (Roberts et al., 2004). A run has at most twice as many windows as a window has seeds.
    """
    empty_runs = WindowRuns(
        *(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.uint64, bool))
    )
    chunks = [
        _compute_chunk_runs(data, offsets, start, window, seed_len)
        for start in range(0, len(data) - window + 1, _CHUNK_SIZE)
    ]
    return WindowRuns(*map(np.concatenate, zip(empty_runs, *chunks)))

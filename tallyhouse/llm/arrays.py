"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def owners(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def lookup_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `known`, or -1 if it is not found."""
    return pc.index_in(values, pa.array(known)).fill_null(-1).to_numpy()


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the start position of every window of `length` values that fits in one sequence."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes value."""
    mask = np.zeros(len(keys[0]), dtype=bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and length of every run of equal keys."""
    starts = np.flatnonzero(is_run_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def run_minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return, for each position, the minimum value of its run."""
    return np.repeat(
        np.minimum.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values in log(width) passes."""
    hashes = values.astype(np.uint64) * np.uint64(_GOLDEN_RATIO)
    for level, step in enumerate(_doubling_steps(width)):
        combined = hashes[:-step] * np.uint64(pow(_GOLDEN_RATIO, 2**level, 2**64))
        hashes = np.add(combined, hashes[step:], out=combined)
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `width` values in log(width) passes."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values

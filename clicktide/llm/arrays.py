"""NumPy helpers shared by the operators' executor-side code."""

from itertools import pairwise

import numpy as np

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to pseudorandom unsigned values with a bijective mixing function."""
    mixed = values.view(np.uint64) * _FIRST_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, using a plain sort if key and index pack into an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any of the half-open spans."""
    starts, ends = merge_spans(starts, ends)
    deltas = np.zeros(size + 1, dtype=np.int8)
    deltas[starts], deltas[ends] = 1, -1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order. Spans must be non-empty."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, dtype=bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def batch_slices(
    sizes: np.ndarray, target_size: int, groups: np.ndarray | None = None
) -> list[slice]:
    """Split items into slices totalling about ``target_size`` each, keeping runs of equal ``groups`` together."""
    candidates = np.arange(len(sizes)) if groups is None else run_starts(groups)
    batch_starts = candidates[
        run_starts(lengths_to_offsets(sizes)[candidates] // target_size)
    ]
    return [
        slice(start, stop)
        for start, stop in pairwise([*batch_starts.tolist(), len(sizes)])
    ]

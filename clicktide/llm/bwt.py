"""Group identical fixed-length substrings within a shard using its Burrows-Wheeler transform (BWT).

See Beller et al., "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013).
"""

import numpy as np

from clicktide.llm.arrays import (
    distinct,
    lengths_to_segment_ids,
    concat_ranges,
    stable_argsort,
)
from clicktide.llm.text import Texts

# Symbol 0 is the end-of-text sentinel, and byte b is encoded as symbol b + 1.
_SYMBOL_BITS = 9
_SEED_SYMBOLS = 4


def min_substring_labels(texts: Texts, labels: np.ndarray, length: int) -> np.ndarray:
    """Return, for each byte position, the minimum label of the texts containing the ``length`` bytes starting there.

    Positions with fewer than ``length`` bytes remaining get the label of their own text.
    """
    symbols = np.insert(texts.codes.astype(np.uint16) + 1, texts.offsets[1:], 0)
    suffix_array = build_suffix_array(symbols, length)
    group_offsets = np.flatnonzero(
        build_lcp_array(symbols[suffix_array - 1], length) < length
    )
    min_labels = np.minimum.reduceat(
        labels[lengths_to_segment_ids(texts.lengths + 1)[suffix_array]],
        group_offsets[:-1],
    )
    position_labels = np.empty(len(symbols), dtype=labels.dtype)
    position_labels[suffix_array] = np.repeat(min_labels, np.diff(group_offsets))
    return position_labels[symbols != 0]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols.

    A partial sort is enough: backward extension of shorter strings does not depend on the order of tied suffixes.
    """
    keys = np.zeros(len(symbols), dtype=np.int64)
    for offset in range(_SEED_SYMBOLS):
        keys = keys << _SYMBOL_BITS | np.roll(symbols, -offset)
    order = stable_argsort(keys)
    prefix_length = _SEED_SYMBOLS
    while prefix_length < depth:
        sorted_keys = keys[order]
        ranks = np.zeros_like(keys)
        ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        keys = ranks * len(ranks) + np.roll(ranks, -prefix_length)
        order = stable_argsort(keys)
        prefix_length = 2 * prefix_length
    return order


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array from the BWT alone, capping values at ``max_lcp``.

    The intervals of all strings of a given length are extended backwards in one batch. If an extension ends at a
    boundary not set by a shorter string, the LCP of the two adjacent rows is exactly that length. Only those
    intervals are extended further. The result has a trailing 0 for the boundary after the last row.
    """
    size = len(bwt)
    first_to_last = np.argsort(bwt, kind="stable")
    last_to_first = np.empty(size, dtype=np.int64)
    last_to_first[first_to_last] = np.arange(size)
    bucket_ends = distinct(np.cumsum(np.bincount(bwt)))

    prev_rows = np.roll(first_to_last, 1)
    next_rows = np.roll(first_to_last, -1)
    prev_rows[bucket_ends % size], next_rows[bucket_ends - 1] = -1, size
    prev_occurrence = prev_rows[last_to_first]
    next_occurrence = next_rows[last_to_first]

    # Give each sentinel its own interval so that common prefixes never cross a text boundary.
    bounds = np.concatenate([np.arange(bucket_ends[0]), bucket_ends])
    lcp = np.full(size + 1, max_lcp, dtype=np.int32)
    lcp[bounds] = 0
    starts, ends = bounds[:-1], bounds[1:]
    for length in range(1, max_lcp):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        first_occurrences = rows[
            np.flatnonzero(prev_occurrence[rows] < np.repeat(starts, sizes))
        ]
        last_occurrences = rows[
            np.flatnonzero(next_occurrence[rows] >= np.repeat(ends, sizes))
        ]
        starts = np.sort(last_to_first[first_occurrences])
        ends = np.sort(last_to_first[last_occurrences]) + 1
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp

"""Suffix array construction for one bounded shard by two-stage sorting (Itoh and Tanaka 1999; Ko and Aluru 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tractwise.llm.arrays import Ragged, sliding_uint64, run_starts


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start offsets, sorted by at least the first ``depth`` bytes. The text is zero-padded.

    Only S-type suffixes (smaller than their successor) are sorted by comparison. They fill the end of the bucket for
    their first byte. L-type suffixes (greater than their successor) use induced sorting: a single left-to-right scan
    reaches the successor first and puts the suffix in the next free slot at the front of its bucket.
    """
    is_s_type = smaller_than_successor(text)
    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    next_free = bucket_ends - bucket_sizes
    order = np.empty(len(text), np.int64)

    s_suffixes = _sort_directly(text, np.flatnonzero(is_s_type), depth)
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    order[Ragged.ranges(bucket_ends - s_counts, s_counts).values] = s_suffixes

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[successors > 0] - 1
        suffixes = suffixes[~is_s_type[suffixes]]
        buckets = text[suffixes]
        counts = np.bincount(buckets, minlength=256)
        order[Ragged.ranges(next_free, counts).values] = suffixes[
            np.argsort(buckets, kind="stable")
        ]
        next_free[:] += counts

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[byte] - bucket_sizes[byte]
        # A run of this byte appends to the bucket while it is being scanned.
        while scan_start < (scan_end := next_free[byte]):
            induce(order[scan_start:scan_end])
            scan_start = scan_end
        induce(order[scan_start : bucket_ends[byte]])
    return order


def adjacent_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes in ``order``, capped at ``depth`` bytes."""
    packed = sliding_uint64(text)
    left = order[:-1]
    right = order[1:]
    lcp = np.minimum(depth, len(text) - np.maximum(left, right))
    pending = np.arange(len(left))
    for offset in range(0, depth, 8):
        pending = pending[lcp[pending] > offset]
        diff = packed[left[pending] + offset] ^ packed[right[pending] + offset]
        mismatched = pending[diff != 0]
        diff_bits = diff[diff != 0]
        equal_bytes = (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))).astype(np.int64)
            // 8
        )
        lcp[mismatched] = np.minimum(lcp[mismatched], offset + equal_bytes)
        pending = pending[diff == 0]
    return lcp


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, whose first byte is smaller than the next differing byte."""
    starts = np.flatnonzero(run_starts(text))
    is_ascending = np.diff(text[starts].astype(np.int16), append=-1) > 0
    return np.repeat(is_ascending, np.diff(starts, append=len(text)))


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their 8-byte prefix as an integer, which resolves most, then break ties by string comparison."""
    prefixes = sliding_uint64(text)[suffixes].byteswap()
    prefix_order = np.argsort(prefixes)
    suffixes = suffixes[prefix_order]
    is_run_start = run_starts(prefixes[prefix_order])
    tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    strings = (
        sliding_window_view(np.pad(text, (0, depth)), depth)[suffixes[tied]]
        .view(f"S{depth}")
        .ravel()
    )
    suffixes[tied] = suffixes[tied[np.argsort(strings, kind="stable")]]
    return suffixes

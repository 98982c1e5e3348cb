"""Suffix array construction by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
Suffixes are first bucketed by their leading q bytes, and each has a pointer to its bucket. A bucket whose suffixes
are known to share `depth` bytes is sorted by the pointers of the suffixes that start `depth` bytes later. The
pointers are updated immediately, so subsequent buckets are sorted by more refined keys and gain more depth.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfline.llm.support.arrays import is_run_start, run_starts_to_offsets

_Q = 8
# Adjacent buckets are refined together, in batches of about this many suffixes.
_SUFFIXES_PER_STEP = 2**14


def sort_suffixes(data: np.ndarray, prefix: int) -> np.ndarray:
    """Return all suffix start positions, sorted by their first `prefix` bytes. The data is treated as zero-padded."""
    size = len(data)
    padded = np.append(data, np.zeros(_Q, np.uint8))
    qgrams = np.ndarray(size, ">u8", padded, strides=1).astype(np.uint64)
    suffixes = np.argsort(qgrams)
    # The last entries are an end-of-data sentinel, which sorts first and counts as fully sorted.
    bucket_pointers = np.full(size + 1, -1, np.int32)
    depth = np.full(size + 1, _Q, np.int32)
    depth[size] = prefix

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Bucket the suffixes by their sorted keys and return the slots that need further refinement."""
        bucket_offsets = run_starts_to_offsets(is_run_start(keys))
        bucket_sizes = np.diff(bucket_offsets)
        positions = suffixes[slots]
        bucket_pointers[positions] = np.repeat(slots[bucket_offsets[:-1]], bucket_sizes)
        return slots[
            np.repeat(bucket_sizes > 1, bucket_sizes) & (depth[positions] < prefix)
        ]

    def refine_buckets(slots: np.ndarray) -> np.ndarray:
        positions = suffixes[slots]
        next_positions = np.minimum(positions + depth[positions], size)
        keys = (
            bucket_pointers[positions].astype(np.int64) * (size + 1)
            + bucket_pointers[next_positions]
        )
        order = np.argsort(keys)
        depth[positions] += depth[next_positions]
        suffixes[slots] = positions[order]
        return split_buckets(slots, keys[order])

    unsorted_slots = split_buckets(np.arange(size), qgrams[suffixes])
    while len(unsorted_slots):
        bucket_starts = np.searchsorted(
            unsorted_slots,
            bucket_pointers[suffixes[unsorted_slots[::_SUFFIXES_PER_STEP]]],
        )
        unsorted_slots = np.concatenate(
            [
                refine_buckets(slots)
                for slots in np.split(unsorted_slots, np.unique(bucket_starts)[1:])
            ]
        )
    return suffixes


def find_repeated_windows(
    data: np.ndarray, occurrences: np.ndarray, window: int
) -> np.ndarray:
    """Return the start positions of windows that occur at least twice, weighting each position by `occurrences`.

    Positions with a weight of 0 are not windows and are skipped. Identical windows are adjacent in the suffix array.
    """
    suffixes = sort_suffixes(data, window)
    starts = suffixes[occurrences[suffixes] > 0]
    windows = sliding_window_view(data, window)
    is_repeated = occurrences > 1
    for batch_offset in range(0, len(starts), _SUFFIXES_PER_STEP):
        positions = starts[batch_offset : batch_offset + _SUFFIXES_PER_STEP + 1]
        strings = windows[positions].view(f"S{window}")[:, 0]
        matches_next = strings[1:] == strings[:-1]
        is_repeated[positions[1:][matches_next]] = is_repeated[
            positions[:-1][matches_next]
        ] = True
    return np.flatnonzero(is_repeated)

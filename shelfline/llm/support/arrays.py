"""Utilities for ragged arrays stored as flat values, where segment `i` is `values[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment. Equivalent to `segment_sums`, but optimised for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_starts_to_offsets(run_start_mask: np.ndarray) -> np.ndarray:
    """Return the offsets of the segments that begin where `run_start_mask` is true."""
    return np.append(np.flatnonzero(run_start_mask), len(run_start_mask))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    run_start_mask = np.ones(len(starts), bool)
    run_start_mask[1:] = starts[1:] > ends[:-1]
    return starts[run_start_mask], ends[np.roll(run_start_mask, -1)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return list_array.flatten(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )

"""Minimizer-based partitioning that sends suffixes with a common prefix to the same suffix array.

A window's anchor (its minimizer) is the smallest hash among its substrings of `gram` bytes. It depends only on
the window's content, so identical windows have the same anchor. Adjacent windows usually share an anchor and are
grouped into a run: `n_windows` consecutive windows beginning at `start`.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.support.arrays import (
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts_to_offsets,
    unpack_list_array,
)
from shelfline.llm.support.tasks import ROW_INDEX_COLUMN, Columns, map_texts
from shelfline.llm.support.text import utf8_bytes

_MAX_WINDOWS_PER_RUN = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for a slice's hashes to fit in the CPU cache.
_SLICE_BYTES = 2**17


def compute_anchor_runs(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Explode each binary `text` into its runs. A run can contain duplicate windows only if `recurs` is true."""
    output_schema = "anchor bigint, start int, n_windows int, recurs boolean"
    return map_texts(
        texts,
        partial(_compute_runs, window, gram),
        output_schema,
        slice_bytes=_SLICE_BYTES,
    )


def extract_segments(texts: DataFrame, window: int) -> DataFrame:
    """Explode each binary `text` and its `runs` array into one row per run, with the bytes that the run covers."""

    def extract_batch(texts: pa.Array, run_lists: pa.Array) -> Columns:
        runs, offsets = unpack_list_array(run_lists)
        columns = {
            name: runs.field(name).to_numpy()
            for name in ("anchor", "start", "n_windows")
        }
        return _attach_run_bytes(
            window,
            texts,
            {ROW_INDEX_COLUMN: offsets_to_segment_ids(offsets), **columns},
        )

    return map_texts(
        texts, extract_batch, "anchor bigint, start int, text binary", also=["runs"]
    )


def reanchor_segments(segments: DataFrame, window: int, gram: int) -> DataFrame:
    """Re-segment the same windows using a longer `gram`, so that fewer distinct windows share each anchor."""

    def reanchor_batch(texts: pa.Array, starts: pa.Array) -> Columns:
        runs = _attach_run_bytes(window, texts, _compute_runs(window, gram, texts))
        return {
            **runs,
            "start": runs["start"] + starts.to_numpy()[runs[ROW_INDEX_COLUMN]],
        }

    return map_texts(
        segments,
        reanchor_batch,
        "anchor bigint, start int, text binary",
        also=["start"],
        slice_bytes=_SLICE_BYTES,
    )


def _attach_run_bytes(window: int, texts: pa.Array, runs: Columns) -> Columns:
    data, offsets = utf8_bytes(texts)
    starts = offsets[runs[ROW_INDEX_COLUMN]] + runs["start"]
    ends, data = starts + runs["n_windows"] + window - 1, data.tobytes()
    return {
        **runs,
        "text": [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
    }


def _compute_runs(window: int, gram: int, texts: pa.Array) -> Columns:
    data, offsets = utf8_bytes(texts)
    byte_values = data.astype(np.uint64) + np.uint64(1)
    gram_hashes = _mix_hash_bits(
        _rolling_reduce(
            byte_values, gram, lambda left, right: _mix_hash_bits(left) + right
        )
    )
    anchors = _rolling_reduce(gram_hashes, window - gram + 1, np.minimum)

    run_start_mask = is_run_start(anchors)
    run_start_mask[offsets[offsets < len(run_start_mask)]] = True
    run_offsets = run_starts_to_offsets(run_start_mask)
    # If two windows are identical, the later one has an occurrence of the anchor that ends past the earlier window.
    recurrence_positions = np.flatnonzero(
        (gram_hashes[window - gram :] == anchors) & ~run_start_mask
    )
    recurs = np.diff(np.searchsorted(recurrence_positions, run_offsets)) > 0

    row_ids = np.searchsorted(offsets, run_offsets[:-1], side="right") - 1
    n_valid_windows = np.maximum(
        np.minimum(run_offsets[1:], offsets[row_ids + 1] - window + 1)
        - run_offsets[:-1],
        0,
    )
    n_chunks = -(-n_valid_windows // _MAX_WINDOWS_PER_RUN)
    run_ids = np.repeat(np.arange(len(n_chunks)), n_chunks)
    chunk_starts = concat_ranges(0, n_chunks) * _MAX_WINDOWS_PER_RUN
    return {
        ROW_INDEX_COLUMN: row_ids[run_ids],
        "anchor": anchors[run_offsets[run_ids]].view(np.int64),
        "start": run_offsets[run_ids] + chunk_starts - offsets[row_ids[run_ids]],
        "n_windows": np.minimum(
            n_valid_windows[run_ids] - chunk_starts, _MAX_WINDOWS_PER_RUN
        ),
        "recurs": recurs[run_ids],
    }


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the span covered by each value on every pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    values *= _HASH_MULTIPLIER
    return values

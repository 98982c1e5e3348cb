"""Exact removal of every byte covered by a repeated window.

Implements the substring deduplication of Lee et al., "Deduplicating training data makes language models better"
(2022), using many small suffix arrays instead of one over the whole corpus.

1. Compute an anchor for every window (see `anchors`). A window with a unique anchor cannot be repeated.
2. Extract the bytes of the remaining runs as segments. Identical segments are counted and suffix-sorted only once.
3. Hash-partition the anchors into shards, and find each shard's repeated windows with a suffix array.
4. Replace skewed anchors, whose distinct segments overflow a shard, with longer ones, up to the full window.
5. Join the covered ranges back to their documents.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelfline.llm.repeats.anchors import (
    compute_anchor_runs,
    extract_segments,
    reanchor_segments,
)
from shelfline.llm.repeats.suffix_array import find_repeated_windows
from shelfline.llm.support.arrays import (
    to_list_array,
    merge_intervals,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    unpack_list_array,
)
from shelfline.llm.support.frames import (
    MaterialiseFn,
    select_id_and_text,
    join_lookup_table,
    stored,
    temporary_tables,
)
from shelfline.llm.support.tasks import Columns, map_groups, map_texts
from shelfline.llm.support.text import utf8_bytes
from shelfline.operators.joins import join_null_safe
from shelfline.operators.selection import union_all

SHARD_BYTES = 2**19

# The hash distinguishes different texts that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SEGMENT_KEY = ["anchor", "digest"]
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate substrings from each document.

    Returns `doc_id`, `n_bytes`, `n_removed`, the maximal `removed` byte ranges, and the remaining bytes as `kept`.

    A byte is removed if it is in a span of `window` UTF-8 bytes that also occurs elsewhere, in the same text or
    another. All occurrences are removed, so no tie-breaking is needed. A range may split a multi-byte character.
    Null text is treated as empty, text shorter than the window is unchanged, and long text is not truncated.
    Duplicate rows count as repeats of each other. A null `doc_id` is passed through and other columns are ignored.
    Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    texts = select_id_and_text(docs).select(
        "doc_id", F.hash("text").alias("text_hash"), col("text").cast("binary")
    )
    with temporary_tables() as materialise:
        covered = union_all(
            _find_repeated_ranges(texts, window, shard_bytes, materialise)
        )
        covered = stored(
            covered.groupBy(*_DOCUMENT_KEY).agg(
                collect_set(struct("start", "end")).alias("covered")
            )
        )
    return map_texts(
        join_null_safe(texts, covered, _DOCUMENT_KEY, "left"),
        _remove_ranges,
        _RESULT_SCHEMA,
        also=["covered"],
    ).drop("text_hash")


def _find_repeated_ranges(
    texts: DataFrame, window: int, shard_bytes: int, materialise: MaterialiseFn
) -> Iterator[DataFrame]:
    """Yield the byte ranges covered by repeated windows, as one DataFrame per anchor length used."""
    gram = math.ceil(window / 3)
    segments = extract_segments(
        join_null_safe(
            texts, _find_shared_runs(texts, window, gram, materialise), _DOCUMENT_KEY
        ),
        window,
    )
    while True:
        segments = materialise(
            segments.withColumns({"digest": xxhash64("text"), "size": length("text")})
        )
        anchor_sizes = materialise(
            segments.select(*_SEGMENT_KEY, "size")
            .distinct()
            .groupBy("anchor")
            .agg(F.sum("size").alias("load"))
        )
        is_skewed = (col("load") > 2 * shard_bytes) & lit(gram < window)
        total_bytes, has_skew = anchor_sizes.agg(
            F.sum("load"), bool_or(is_skewed)
        ).first()
        skewed_anchors = anchor_sizes.filter(is_skewed).select("anchor")

        unskewed_segments = join_lookup_table(
            segments, skewed_anchors, ["anchor"], "left_anti"
        )
        segment_ranges = _search_shards(
            unskewed_segments, window, shards=(total_bytes or 0) // shard_bytes + 1
        )
        doc_ranges = join_null_safe(
            segments.select(*_DOCUMENT_KEY, *_SEGMENT_KEY, "start"),
            materialise(segment_ranges),
            _SEGMENT_KEY,
        )
        yield doc_ranges.selectExpr(
            *_DOCUMENT_KEY, "start + first AS start", "start + beyond AS end"
        )
        if not has_skew:
            return
        gram = window - (window - gram) // 3
        segments = join_lookup_table(
            segments, skewed_anchors, ["anchor"], "left_semi"
        ).select(*_DOCUMENT_KEY, "start", "text")
        segments = reanchor_segments(segments, window, gram)


def _find_shared_runs(
    texts: DataFrame, window: int, gram: int, materialise: MaterialiseFn
) -> DataFrame:
    """Collect each document's `runs` whose anchor occurs more than once in the corpus."""
    with temporary_tables() as materialise_intermediate:
        runs = materialise_intermediate(compute_anchor_runs(texts, window, gram))
        anchor_counts = runs.groupBy("anchor").agg(
            F.sum(1 + col("recurs").cast("int")).alias("occurrences")
        )
        shared_runs = join_null_safe(
            runs,
            anchor_counts.filter("occurrences > 1").select("anchor"),
            ["anchor"],
            "left_semi",
        )
        sorted_runs = sort_array(collect_set(struct("start", "n_windows", "anchor")))
        return materialise(
            shared_runs.groupBy(*_DOCUMENT_KEY).agg(sorted_runs.alias("runs"))
        )


def _search_shards(segments: DataFrame, window: int, shards: int) -> DataFrame:
    """Find the half-open ranges [`first`, `beyond`) covered by repeated windows in each distinct segment."""
    distinct_segments = segments.groupBy(*_SEGMENT_KEY, "text").agg(
        count("*").alias("copies")
    )
    sharded_segments = distinct_segments.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(shards))
    )
    output_schema = "anchor bigint, digest bigint, first int, beyond int"
    return map_groups(
        sharded_segments, ["shard"], partial(_search_shard, window), output_schema
    )


def _search_shard(window: int, segments: pa.RecordBatch) -> Columns:
    data, offsets = utf8_bytes(segments["text"])
    n_windows = np.diff(offsets) - window + 1
    occurrences = np.zeros(len(data), np.uint8)
    occurrences[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        np.minimum(segments["copies"].to_numpy(), 2), n_windows
    )
    starts = find_repeated_windows(data, occurrences, window)
    segment_ids = np.searchsorted(offsets, starts, side="right") - 1
    starts -= offsets[segment_ids]
    segment_ids, range_starts, range_ends = _merge_ranges_per_text(
        offsets, segment_ids, starts, starts + window
    )
    return {
        **{name: segments[name].take(segment_ids) for name in _SEGMENT_KEY},
        "first": range_starts,
        "beyond": range_ends,
    }


def _merge_ranges_per_text(
    offsets: np.ndarray, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge ranges within each text. Offsets are padded with a gap so that ranges never merge across texts."""
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_intervals(
        padded_offsets[text_ids] + starts, padded_offsets[text_ids] + ends
    )
    text_ids = np.searchsorted(padded_offsets, starts, side="right") - 1
    return text_ids, starts - padded_offsets[text_ids], ends - padded_offsets[text_ids]


def _remove_ranges(texts: pa.Array, covered: pa.Array) -> Columns:
    data, offsets = utf8_bytes(texts)
    covered, list_offsets = unpack_list_array(covered)
    text_ids, starts, ends = _merge_ranges_per_text(
        offsets,
        offsets_to_segment_ids(list_offsets),
        *(bounds.to_numpy() for bounds in covered.flatten())
    )
    range_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    n_bytes = np.diff(offsets)
    n_removed = segment_sums(ends - starts, range_offsets)
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(offsets[text_ids] + starts, ends - starts)] = False
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(n_bytes - n_removed)),
        pa.py_buffer(data[keep_mask]),
    ]
    return {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), range_offsets
        ),
        "kept": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
    }

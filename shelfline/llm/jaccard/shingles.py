"""Build shingle sets and count how many of each set's shingles occur in other documents.

A shingle is identified by a 64-bit hash of its words after ASCII lowercasing.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import nullifzero, octet_length
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelfline.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts_to_offsets,
)
from shelfline.llm.support.tasks import Columns, map_groups, map_texts
from shelfline.llm.support.text import dictionary_encode, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_MIN_BUCKETS = 256
_COUNTS_SCHEMA = "doc_id bigint, n_shingles bigint, n_shared bigint"


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Replace `text` with its distinct `shingles`, in ascending order, and their 128-bit `digest`."""

    def compute_columns(texts: pa.Array) -> Columns:
        shingles, offsets = _compute_shingle_sets(texts, width)
        digests = [
            xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return {"shingles": to_list_array(shingles, offsets), "digest": digests}

    return map_texts(docs, compute_columns, "shingles array<bigint>, digest binary")


def count_shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return, per `doc_id`, `n_shingles` and `n_shared`, an upper bound on how many also occur in another row.

    Every shingle in the corpus is involved, so they are shuffled in a compact form: each batch of documents emits
    one row per hash bucket, holding 32 more bits of each shingle. Collisions can only increase `n_shared`. Shingles
    repeated within a batch are counted map-side and emitted once, so frequent shingles do not skew a bucket.
    If rows with the same id differ, `n_shingles` is the largest set size and `fewest_shingles` the smallest nonzero one.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    bucket_fn = partial(
        _bucket_shingles, width, max(_MIN_BUCKETS, text_bytes // _TEXT_BYTES_PER_BUCKET)
    )
    bucketed = map_texts(
        docs,
        bucket_fn,
        f"bucket bigint, marks array<int>, holders array<bigint>, {_COUNTS_SCHEMA}",
        also=["doc_id"],
    )
    return (
        map_groups(bucketed, ["bucket"], _count_bucket_shingles, _COUNTS_SCHEMA)
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(nullifzero("n_shingles")).alias("fewest_shingles"),
            F.sum("n_shared").alias("n_shared"),
        )
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_ids, distinct_words = dictionary_encode(words.cast(pa.binary()))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(distinct_words),
    )

    # Zero-pad each text so that shingles never span two texts and a text with too few words still yields one shingle.
    n_words = np.diff(word_offsets)
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[word_ids]
    hashes = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        hashes += padded[step : step + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = hashes[concat_ranges(starts[:-1], n_windows)].view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][n_windows > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _bucket_shingles(
    width: int, buckets: int, texts: pa.Array, doc_ids: pa.Array
) -> Columns:
    """Return one row per bucket with its shingles, followed by one row per document with its map-side counts."""
    shingles, offsets = _compute_shingle_sets(texts, width)
    order = np.argsort(shingles)
    run_offsets = run_starts_to_offsets(is_run_start(shingles[order]))
    doc_indices = offsets_to_segment_ids(offsets)[order]
    frequencies = np.diff(run_offsets)
    distinct_shingles = shingles[order[run_offsets[:-1]]]
    bucket_ids = ((distinct_shingles >> 32) + 2**31) * buckets >> 32
    bucket_offsets = run_starts_to_offsets(is_run_start(bucket_ids))
    bucket_columns = {
        "bucket": bucket_ids[bucket_offsets[:-1]],
        "marks": to_list_array(distinct_shingles.astype(np.int32), bucket_offsets),
        "holders": to_list_array(
            doc_ids.take(pa.array(doc_indices[run_offsets[:-1]], mask=frequencies > 1)),
            bucket_offsets,
        ),
    }
    n_shared = np.bincount(
        doc_indices[np.repeat(frequencies > 1, frequencies)], minlength=len(texts)
    )
    initial_counts = _build_initial_counts(doc_ids, np.diff(offsets), n_shared, buckets)
    rows = pa.concat_tables(
        [pa.table(bucket_columns), initial_counts], promote_options="default"
    )
    return {name: rows[name].combine_chunks() for name in rows.column_names}


def _build_initial_counts(
    doc_ids: pa.Array, n_shingles: np.ndarray, n_shared: np.ndarray, buckets: int
) -> pa.Table:
    """Build per-document counts, pre-aggregating duplicate rows. They pass through a bucket to avoid rescanning the texts."""
    row_counts = pa.table(
        {"doc_id": doc_ids, "n_shingles": n_shingles, "n_shared": n_shared}
    )
    aggregated = row_counts.group_by(
        ["doc_id", "n_shingles"], use_threads=False
    ).aggregate([("n_shared", "sum")])
    bucket_ids = pd.util.hash_array(
        aggregated["doc_id"].fill_null(0).to_numpy()
    ) % np.uint64(buckets)
    return aggregated.rename_columns({"n_shared_sum": "n_shared"}).append_column(
        "bucket", [bucket_ids.astype(np.int64)]
    )


def _count_bucket_shingles(rows: pa.RecordBatch) -> Columns:
    is_shared = pd.Index(rows["marks"].flatten().to_numpy()).duplicated(keep=False)
    shared_counts = pc.value_counts(
        rows["holders"].flatten().filter(is_shared).drop_null()
    )
    initial_counts = rows.filter(rows["n_shingles"].is_valid())
    return {
        "doc_id": pa.concat_arrays(
            [initial_counts["doc_id"], shared_counts.field("values")]
        ),
        "n_shingles": pa.concat_arrays(
            [initial_counts["n_shingles"], pa.nulls(len(shared_counts), pa.int64())]
        ),
        "n_shared": pa.concat_arrays(
            [initial_counts["n_shared"], shared_counts.field("counts")]
        ),
    }

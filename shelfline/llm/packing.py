"""Pack documents into training sequences using best-fit decreasing bin packing.

The method is from Ding et al., "Fewer truncations improve language modeling" (2024). Only documents longer
than a sequence are split, into full-length chunks and a remainder. Chunks are then assigned longest first,
each to the open sequence with the tightest fit. Spark hash-partitions the chunks into shards and sorts them.
Each shard is packed in one streaming pass and wastes about one extra sequence compared with global packing.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfline.llm.support.arrays import lengths_to_offsets, concat_ranges
from shelfline.llm.support.frames import select_id_and_text, replicate_rows, stored
from shelfline.llm.support.tasks import (
    ROW_INDEX_COLUMN,
    Columns,
    map_batches,
    map_texts,
)
from shelfline.llm.tokens.vocabulary import (
    BYTE_LEVEL_VOCABULARY,
    Encoder,
    load_vocabulary,
)

SEQUENCE_LENGTH = 2048
DOCUMENTS_PER_SHARD = 8192
_ID_BYTES = 4
_CHUNK_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")


def pack_documents(
    docs: DataFrame,
    vocabulary: str = BYTE_LEVEL_VOCABULARY,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
    keep_ids: bool = True,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Return one row per document chunk, with its `sequence_id` and its `offset` in that sequence.

    Each document is encoded as its token ids followed by `end_id`, `doc_tokens` in total. A chunk holds `length`
    tokens from `start`, stored in `ids` as little-endian 32-bit integers with checksum `ids_crc32`. If `keep_ids`
    is false, only the layout is shuffled and returned. Sequence ids are unique but not consecutive.

    A null or empty text encodes to just `end_id`. Duplicate rows are each packed; they get a zero-based `copy` number
    and are sharded independently. A null `doc_id` is passed through and other columns are ignored. Chunks of equal
    length are ordered by hash, so the result does not depend on partitioning. Empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive.")
    shards = max(1, math.ceil(docs.count() / documents_per_shard))
    chunk_fn = partial(
        _split_into_chunks,
        Encoder(load_vocabulary(vocabulary)),
        sequence_length,
        end_id,
    )

    def build_chunks(texts: DataFrame) -> DataFrame:
        chunks = map_texts(
            texts,
            chunk_fn,
            "start bigint, length bigint, doc_tokens bigint, ids binary",
        )
        return chunks.withColumn("ids_crc32", crc32("ids"))

    # Number duplicates where the rows are narrowest: before chunking if token ids are kept, otherwise after.
    texts = select_id_and_text(docs)
    if keep_ids:
        chunks = add_copy_number(texts, build_chunks).select(
            *_CHUNK_COLUMNS, "copy", "ids"
        )
    else:
        chunks = add_copy_number(build_chunks(texts).select(*_CHUNK_COLUMNS))
    packed = assign_chunks_to_sequences(chunks, sequence_length, shards)
    return packed.select(
        *_CHUNK_COLUMNS, "sequence_id", "offset", *chunks.drop(*_CHUNK_COLUMNS).columns
    )


def add_copy_number(
    df: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Add a `copy` number to distinguish duplicate rows. Duplicates share the work of `prepare`, as in `replicate_rows`."""
    row_counts = stored(df.groupBy(*df.columns).agg(count("*").alias("copies")))
    return replicate_rows(row_counts, "copies", "copy", prepare=prepare)


def assign_chunks_to_sequences(
    chunks: DataFrame, sequence_length: int, shards: int
) -> DataFrame:
    """Add `sequence_id` and `offset` to each chunk. Chunks must fit in a sequence, and duplicates must already be numbered."""
    sharded = (
        chunks.withColumn("draw", xxhash64(*chunks.drop("ids").columns))
        .withColumn("shard", pmod("draw", lit(shards)))
        .repartition("shard")
        .sortWithinPartitions("shard", desc("length"), "draw")
        .drop("draw")
    )
    output_schema = StructType(
        chunks.schema.fields
        + StructType.fromDDL("sequence_id bigint, offset bigint").fields
    )
    return map_batches(
        sharded, partial(_pack_best_fit, sequence_length, shards), output_schema
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, `n_tokens`, and the `doc_ids` and `offsets` of its chunks.

    The ids are padded to `sequence_length` unless the token count is a power of two, which can be batched unpadded.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        rpad(concatenated_ids, (_ID_BYTES * padded_length).cast("int"), padding).alias(
            "ids"
        ),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class SequenceCapacityTree:
    """Segment tree of open sequences, with one leaf per remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, sequence_length: int):
        self._sequence_length = sequence_length
        self._first_leaf = 1 << sequence_length.bit_length()
        self._largest_room = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = {}
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence, or a new one if none fits. Return the sequence index and offset."""
        if self._largest_room[1] >= length:
            capacity = self._tightest_room(length)
            sequence_idx = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._sequence_length
            sequence_idx = self._opened
            self._opened += 1
        if capacity > length:
            self._with_room.setdefault(capacity - length, []).append(sequence_idx)
            self._refresh(capacity - length)
        return sequence_idx, self._sequence_length - capacity

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._largest_room[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._largest_room[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._largest_room[node] = max(
                self._largest_room[2 * node], self._largest_room[2 * node + 1]
            )


def _split_into_chunks(
    encoder: Encoder, sequence_length: int, end_id: int, texts: pa.Array
) -> Columns:
    ids, offsets = encoder.encode(texts).ids()
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_tokens = np.diff(offsets) + 1
    n_chunks = -(-doc_tokens // sequence_length)
    row_indices = np.repeat(np.arange(len(texts)), n_chunks)
    start = concat_ranges(0, n_chunks) * sequence_length
    length = np.minimum(doc_tokens[row_indices] - start, sequence_length)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(_ID_BYTES * length)),
        pa.py_buffer(ids),
    ]
    chunk_bytes = pa.Array.from_buffers(pa.large_binary(), len(row_indices), buffers)
    return {
        ROW_INDEX_COLUMN: row_indices,
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[row_indices],
        "ids": chunk_bytes,
    }


def _pack_best_fit(
    sequence_length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard, capacity_tree = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                capacity_tree = SequenceCapacityTree(sequence_length)
            sequence_idx, offset = capacity_tree.place(length)
            sequence_ids.append(sequence_idx * shards + shard)
            offsets.append(offset)
        output_batch = batch.drop_columns(["shard"]).append_column(
            "sequence_id", pa.array(sequence_ids, pa.int64())
        )
        yield output_batch.append_column("offset", pa.array(offsets, pa.int64()))

"""Tests that sequence packing preserves every token and matches reference best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfline.llm import queries
from shelfline.llm.packing import (
    SequenceCapacityTree,
    assemble_sequences,
    add_copy_number,
    pack_documents,
    assign_chunks_to_sequences,
)
from shelfline.llm.support.frames import COPIES_PER_CHUNK
from tests.llm.support import (
    documents,
    library_ids,
    generate_random_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, rows_of


def split_into_chunks(rows, sequence_length):
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 1], "<u4")
        for start in range(0, len(ids), sequence_length):
            chunk = ids[start : start + sequence_length]
            yield doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)


def assert_packed(chunks, rows, sequence_length):
    """Assert that each chunk appears once and each sequence is filled contiguously. Return the padding ratio."""
    assert_same_rows(
        [tuple(chunk[:5]) for chunk in chunks],
        list(split_into_chunks(rows, sequence_length)),
    )
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert max(token_counts.values()) <= sequence_length
    return 1 - token_counts.total() / (len(token_counts) * sequence_length)


def test_capacity_tree_finds_best_fit():
    rng = random.Random(1)
    for size in (1, 7, 64, 100):
        tree, capacities = SequenceCapacityTree(size), []
        for length in (rng.randint(1, size) for _ in range(400)):
            best_fit = min(
                (capacity for capacity in capacities if capacity >= length),
                default=size,
            )
            sequence_id, offset = tree.place(length)
            capacities += [size] * (sequence_id == len(capacities))
            assert capacities[sequence_id] == best_fit == size - offset
            capacities[sequence_id] -= length


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = with_edge_case_rows(
        [
            *(generate_random_text(rng, rng.randint(1, 30)) for _ in range(60)),
            "a" + " a" * 30,
            generate_random_text(rng, 20_000),
        ]
    )
    docs_df = documents(spark, rows)
    packed_df = pack_documents(docs_df, sequence_length=32, documents_per_shard=25)
    chunks = packed_df.collect()
    assert_packed(chunks, rows, 32)
    single_partition_df = pack_documents(
        docs_df.coalesce(1), sequence_length=32, documents_per_shard=25
    )
    assert Counter(single_partition_df.collect()) == Counter(chunks)

    expected = defaultdict(lambda: np.full(32, 7, "<u4"))
    for chunk in chunks:
        assert zlib.crc32(chunk.ids) == chunk.ids_crc32
        expected[chunk.sequence_id][chunk.offset :][: chunk.length] = np.frombuffer(
            chunk.ids, "<u4"
        )
    assembled = rows_of(
        assemble_sequences(packed_df, 32, pad_id=7), "sequence_id", "ids"
    )
    end_offsets = {
        chunk.sequence_id: chunk.offset + chunk.length
        for chunk in sorted(chunks, key=lambda chunk: chunk.offset)
    }
    lengths = {
        sequence_id: end if end.bit_count() == 1 else 32
        for sequence_id, end in end_offsets.items()
    }
    assert dict(assembled) == {
        sequence_id: ids[: lengths[sequence_id]].tobytes()
        for sequence_id, ids in expected.items()
    }
    assert pack_documents(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("keep_ids", [True, False])
def test_each_document_copy_keeps_all_chunks(spark, keep_ids):
    copy_counts = {
        (1, "a b c d e f"): COPIES_PER_CHUNK + 2,
        (2, "a b c d e f"): 2,
        (3, None): 1,
    }
    packed_df = pack_documents(
        documents(spark, list(Counter(copy_counts).elements())),
        sequence_length=4,
        keep_ids=keep_ids,
    )
    expected = [
        (*chunk, copy)
        for row, n in copy_counts.items()
        for chunk in split_into_chunks([row], 4)
        for copy in range(n)
    ]
    assert_same_rows(
        [(*chunk[:5], chunk.copy) for chunk in packed_df.collect()], expected
    )


def test_heavily_duplicated_chunk_is_distributed_across_shards(spark):
    skewed_df = spark.range(4000).selectExpr(
        "1L AS doc_id", "0L AS start", "3L AS length"
    )
    shard_counts = Counter(
        row.sequence_id % 4
        for row in assign_chunks_to_sequences(
            add_copy_number(skewed_df), 10, shards=4
        ).collect()
    )
    assert shard_counts.total() == 4000 and max(shard_counts.values()) < 1150


def test_sample_corpus_has_low_padding_ratio(spark, data_dir):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    assert (
        assert_packed(queries.packed_sequences(spark, data_dir).collect(), rows, 2048)
        < 0.005
    )

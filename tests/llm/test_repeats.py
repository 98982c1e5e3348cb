"""Tests that suffix-array substring deduplication matches brute-force window counting."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfline.llm import queries
from shelfline.llm.repeats import suffix_array
from shelfline.llm.repeats.removal import remove_repeated_passages
from tests.llm.support import (
    documents,
    generate_random_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, rows_of


def brute_force_remove_repeats(rows, window):
    """Yield the document ID, size in bytes, removed ranges and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], remaining


@pytest.mark.parametrize("suffixes_per_step", [1, 7, 10_000])
def test_suffixes_are_sorted_by_prefix(monkeypatch, suffixes_per_step):
    monkeypatch.setattr(suffix_array, "_SUFFIXES_PER_STEP", suffixes_per_step)
    rng = random.Random(1)
    for _ in range(25):
        fragments = [
            bytes(rng.choices(b"\0\1\xff", k=rng.randint(1, 20))) for _ in range(3)
        ]
        data, prefix_length = b"".join(
            rng.choices(fragments, k=rng.randint(1, 40))
        ), rng.choice([1, 9, 50, 1000])
        order = suffix_array.sort_suffixes(np.frombuffer(data, np.uint8), prefix_length)
        prefixes = [
            data[start : start + prefix_length].ljust(prefix_length, b"\0")
            for start in order
        ]
        assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_skewed_anchors_overlaps_and_edge_case_rows(spark):
    rng = random.Random(2)
    full_window = generate_random_text(rng, 9)[:20]
    below_window = generate_random_text(rng, 9)[:19]
    split_text = generate_random_text(rng, 9)[:30]
    texts = [
        generate_random_text(rng, 10),
        *(
            f"{generate_random_text(rng, 3, vocabulary=30)} a line in many {generate_random_text(rng, 3, vocabulary=30)}"
            for _ in range(400)
        ),
        *("".join(rng.choices("aé", k=rng.randint(0, 60))) for _ in range(100)),
        *(
            f"<{full_window}>",
            f"({full_window})",
            f"<{below_window}>",
            f"({below_window})",
            split_text,
            split_text[:15],
            split_text[15:],
        ),
        *(
            "y" * 20,
            "z" * 21,
            "qr" * 11,
            "uvw" * 7,
            "-" * 5000,
            generate_random_text(rng, 30_000),
        ),
    ]
    rows = [*with_edge_case_rows(texts), (1, generate_random_text(rng, 12))]
    result_df = remove_repeated_passages(
        documents(spark, rows), window=20, shard_bytes=500
    ).drop("n_removed")
    assert_same_rows(rows_of(result_df), list(brute_force_remove_repeats(rows, 20)))


def test_sample_corpus_matches_brute_force(spark, small_corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(removed_ranges),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, removed_ranges, remaining in brute_force_remove_repeats(
            read_sample_rows(small_corpus, "documents", "doc_id", "text"), 200
        )
    ]
    assert_same_rows(rows_of(queries.repeated_passages(spark, small_corpus)), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()

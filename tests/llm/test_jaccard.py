"""Tests that the Jaccard similarity join finds the same components as a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from shelfline.llm.jaccard.join import find_near_duplicate_components
from tests.llm.support import (
    documents,
    generate_random_text,
    smallest_linked,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def brute_force_jaccard_clusters(rows, width=5, percent=80):
    def build_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = sorted(
        ((doc_id, build_shingles(text)) for doc_id, text in rows),
        key=lambda pair: len(pair[1]),
    )
    edges = [
        (left_id, right_id)
        for (left_id, smaller), (right_id, larger) in combinations(
            [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
        )
        if 100 * len(smaller) >= percent * len(larger)
        and 100 * len(smaller & larger) >= percent * len(smaller | larger)
    ]
    shingle_counts = {doc_id: len(shingles) for doc_id, shingles in shingle_sets}
    return [
        (doc_id, shingle_counts[doc_id], component)
        for doc_id, component in smallest_linked(shingle_counts, edges).items()
    ]


def mutate_text(rng, text, n_changes):
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = generate_random_text(rng, 1, vocabulary=4)
    return " ".join(words)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_on_duplicates_chains_boilerplate_and_edge_cases(spark):
    rng = random.Random(1)
    base_text = generate_random_text(rng, 100)
    footer = generate_random_text(rng, 30)
    long_text = generate_random_text(rng, 30_000)
    chain_words = generate_random_text(rng, 300).split()
    at_threshold = generate_random_text(rng, 14).split()
    below_threshold = generate_random_text(rng, 23).split()
    texts = [
        *(mutate_text(rng, base_text, rng.randint(1, 4)) for _ in range(150)),
        *(
            f"{generate_random_text(rng, rng.randint(1, 8))}\n{footer}"
            for _ in range(60)
        ),
        *(" ".join(chain_words[start : start + 50]) for start in range(0, 100, 4)),
        *["one flood of exact copies of a text"] * 150,
        *(
            " ".join(words)
            for words in (
                at_threshold,
                at_threshold[:12],
                below_threshold,
                below_threshold[:19],
            )
        ),
        *(
            long_text,
            mutate_text(rng, long_text, 100),
            "Few WORDS",
            "few\twords",
            "few words É",
            "few words é",
        ),
    ]
    rng.shuffle(texts)
    rows = [*with_edge_case_rows(texts), (5, "tie"), (-3, base_text)]
    actual = find_near_duplicate_components(
        documents(spark, rows), shingles_per_group=4096
    )
    assert_same_rows(rows_of(actual), brute_force_jaccard_clusters(rows))


def test_matches_brute_force_on_dense_random_sets_near_threshold(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_random_text(rng, rng.randint(5, 14), vocabulary=20))
        for doc_id in range(500)
    ]
    expected = brute_force_jaccard_clusters(rows, width=1, percent=60)
    assert 50 < len({component for _, _, component in expected}) < 450
    actual = find_near_duplicate_components(
        documents(spark, rows), width=1, percent=60, shingles_per_group=4096
    )
    assert_same_rows(rows_of(actual), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(documents(spark, [])).isEmpty()

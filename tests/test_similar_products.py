"""Test similar-product recommendations against brute-force pairwise Jaccard similarity."""

import random
import unicodedata
from collections import defaultdict

from shelfline.merchandising import queries, similar
from shelfline.merchandising.similar import similar_products
from tests.support import (
    assert_same_rows,
    categories,
    facts,
    products,
    rows_of,
    run_sql,
    measure_shuffle_bytes,
)


def tokenize_name(name: str) -> frozenset[str]:
    chars = (
        c if unicodedata.category(c)[0] in "LMN" else " "
        for c in name.split("(")[0].lower()
    )
    return frozenset("".join(chars).split())


def test_total_similarity_is_close_to_brute_force_optimum(spark, data_dir):
    latest_sql = "SELECT product_id, max_by(category_key, ingestion_date) AS category_key FROM fact_product_snapshot"
    joined_sql = f"({latest_sql} GROUP BY 1) JOIN dim_product USING (product_id) JOIN dim_category USING (category_key)"
    rows = run_sql(
        data_dir,
        f"SELECT product_id, cat_l1, product_name FROM {joined_sql} ORDER BY 1",
    ).fetchall()
    keys_by_id = {
        product_id: (category, tokenize_name(name))
        for product_id, category, name in rows
    }
    keys_by_id = {product_id: key for product_id, key in keys_by_id.items() if all(key)}
    canonical_ids = {
        key: product_id for product_id, key in reversed(keys_by_id.items())
    }

    actual = defaultdict(list)
    for product_id, rank, match_id, similarity in sorted(
        rows_of(queries.similar_products(spark, data_dir))
    ):
        actual[product_id].append((-similarity, match_id))
        assert rank == len(actual[product_id]) <= 5
    optimal_total = 0
    for product_id, (category, tokens) in keys_by_id.items():
        same_category = (
            (other, match_id)
            for (other_category, other), match_id in canonical_ids.items()
            if other_category == category
        )
        scored = [
            (-len(tokens & other) / len(tokens | other), match_id)
            for other, match_id in same_category
        ]
        candidates = sorted(pair for pair in scored if 0.3 <= -pair[0] < 1)
        assert actual[product_id] == [
            pair for pair in candidates if pair in actual[product_id]
        ]
        optimal_total -= sum(neg_score for neg_score, _ in candidates[:5])
    assert (
        -sum(neg_score for pairs in actual.values() for neg_score, _ in pairs)
        >= 0.95 * optimal_total
        > 0
    )


def test_dense_category_returns_exact_top_matches(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(14)]
    names = [" ".join(rng.sample(vocabulary, rng.randint(3, 10))) for _ in range(1400)]
    # These two names match only each other, exactly at the minimum similarity threshold.
    names += ["a b c d e f", "a b c g h i j"]
    tokens_by_id = {f"P{i}": tokenize_name(name) for i, name in enumerate(names, 1)}
    canonical_ids = {
        tokens: product_id
        for product_id, tokens in sorted(tokens_by_id.items(), reverse=True)
    }
    expected = []
    for product_id, tokens in tokens_by_id.items():
        scored = (
            (-len(tokens & other) / len(tokens | other), match_id)
            for other, match_id in canonical_ids.items()
        )
        top_k = sorted(pair for pair in scored if 0.3 <= -pair[0] < 1)[:5]
        expected += [
            (product_id, rank, match_id, -neg_score)
            for rank, (neg_score, match_id) in enumerate(top_k, 1)
        ]
    result = similar_products(
        facts(spark, *[{}] * len(names)),
        products(spark, *names),
        categories(spark, "A"),
    )
    assert_same_rows(rows_of(result), expected)


def test_variants_share_recommendations_and_are_recommended_once(spark):
    products_df = products(
        spark,
        "Steel mug (Red)",
        "MUG, steel",
        "steel mug 2",
        "steel pan",
        "(no words)",
        "steel mug 3",
    )
    result = similar_products(
        facts(spark, *[{}] * 5, {"category_key": 2}),
        products_df,
        categories(spark, "A", "B"),
    )
    variant_rows = [
        (product_id, *match)
        for product_id in ("P1", "P2")
        for match in ((1, "P3", 2 / 3), (2, "P4", 1 / 3))
    ]
    assert_same_rows(
        rows_of(result), [*variant_rows, ("P3", 1, "P1", 2 / 3), ("P4", 1, "P1", 1 / 3)]
    )


def test_matches_brute_force_with_small_blocks_tiles_ties_and_long_names(
    spark, monkeypatch
):
    for setting, value in {
        "NAMES_PER_BLOCK": 90,
        "TILE_ROWS": 7,
        "TILE_COLUMNS": 11,
    }.items():
        monkeypatch.setattr(similar, setting, value)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    names = [
        " ".join([f"brand{i % 40}", *rng.sample(vocabulary[:12], rng.randint(1, 8))])
        for i in range(300)
    ]
    names += [f"plain steel mug model{i}" for i in range(120)]
    names += [" ".join(rng.sample(vocabulary, 290)) for _ in range(7)]
    tokens_by_id = {f"P{i}": tokenize_name(name) for i, name in enumerate(names, 1)}
    canonical_ids = {
        tokens: product_id
        for product_id, tokens in sorted(tokens_by_id.items(), reverse=True)
    }
    expected = []
    for product_id, tokens in tokens_by_id.items():
        scored = (
            (-len(tokens & other) / len(tokens | other), match_id)
            for other, match_id in canonical_ids.items()
        )
        top_k = sorted(pair for pair in scored if 0.3 <= -pair[0] < 1)[:5]
        expected += [
            (product_id, rank, match_id, -neg_score)
            for rank, (neg_score, match_id) in enumerate(top_k, 1)
        ]
    result = similar_products(
        facts(spark, *[{}] * len(names)),
        products(spark, *names),
        categories(spark, "A"),
    )
    assert_same_rows(rows_of(result), expected)


def test_dense_category_has_bounded_shuffle_bytes_per_name(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(24)]
    names = [" ".join(rng.sample(vocabulary, 8)) for _ in range(5000)]
    tables = (
        facts(spark, *[{}] * len(names)),
        products(spark, *names),
        categories(spark, "A"),
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: similar_products(*tables).collect())
        < 1500 * len(names)
    )

"""Test bundles and taxonomy suggestions against brute-force and hand-computed results."""

import math
import re
from collections import Counter, defaultdict

import pytest

from shelfline import schema
from shelfline.merchandising import queries
from shelfline.merchandising.merges import suggest_category_merges
from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.sql_definitions import load_sql_definition
from tests.support import assert_same_rows, categories, products, rows_of, run_sql


def brute_force_bundles(data_dir: str) -> list[tuple]:
    """Compute the expected bundle rows by comparing every deal with every cross-sell candidate (gem)."""
    offers = run_sql(
        data_dir,
        f"""SELECT product_id, category_key, cat_l1, discounted_price,
            rating >= 4 AND rating_count >= 100 AND discount_percentage > 50,
            rating >= 4.5 AND rating_count >= 500 AND discounted_price <= 1000
        FROM ({load_sql_definition("priced_products")}) SEMI JOIN dim_product USING (product_id)
        ORDER BY value_score DESC, product_id""",
    ).fetchall()
    overlaps = run_sql(data_dir, load_sql_definition("category_overlap")).fetchall()
    affinity = {frozenset(row[:2]): row[-1] for row in overlaps}

    rows, bundle_counts = [], Counter()
    for deal_id, deal_key, deal_l1, deal_price, is_deal, _ in offers:
        top_gem_by_category = {}
        for gem_id, gem_key, gem_l1, price, _, is_gem in offers:
            overlap = affinity.get(frozenset((gem_key, deal_key)), 0.0)
            if (
                is_deal
                and is_gem
                and gem_key != deal_key
                and (overlap or (gem_l1 is not None and gem_l1 == deal_l1))
            ):
                top_gem_by_category.setdefault(gem_key, (gem_id, overlap, price))
        if top_gem_by_category:
            items = [
                (deal_id, None, deal_price),
                *sorted(top_gem_by_category.values(), key=lambda gem: -gem[1])[:2],
            ]
            bundle_counts[deal_l1] += 1
            placement = "banner" if bundle_counts[deal_l1] <= 3 else "checkout"
            bundle_price = float(sum(price for *_, price in items))
            rows += [
                (deal_id, position, placement, *item[:2], bundle_price)
                for position, item in enumerate(items)
            ]
    return rows


def test_bundles_match_brute_force(spark, any_dir):
    bundles_df = queries.promotion_bundles(spark, any_dir).filter(
        "bundle_discount BETWEEN 0 AND 100"
    )
    columns = (
        "bundle_id",
        "position",
        "placement",
        "product_id",
        "affinity",
        "bundle_price",
    )
    assert_same_rows(rows_of(bundles_df, *columns), brute_force_bundles(any_dir))


def test_merge_suggestions_cover_each_reason(spark):
    names_by_category = {
        "Home & Garden|Mugs": ["stoneware coffee mug"] * 6,
        "HomeAndGarden|Kits": ["sewing kit"],
        "home and garden|mug": ["anything"],
        "Home & Garden|Kitchen|Mugs": ["coffee mug X200"],
        "Home & Garden|Police|Mugs": ["wanted poster"],
        "Camping|Mugs": ["stoneware coffee mug"],
        "Gifts|Mugs": [],
        "Home & Garden|Attic|Mugs": [],
    }
    assignments = [
        (key, name)
        for key, names in enumerate(names_by_category.values(), start=1)
        for name in names
    ]
    bridge_rows = [
        (f"P{i}", key) for i, (key, _) in enumerate(assignments, start=1)
    ] + [("P1", 7), ("P2", 7)]
    suggestions_df = suggest_category_merges(
        categories(spark, *names_by_category),
        create_small_dataframe(spark, bridge_rows, schema.BRIDGE.ddl),
        products(spark, *(name for _, name in assignments)),
    )
    assert sorted(
        rows_of(suggestions_df, "category_key", "target_key", "suggestion", "reason")
    ) == [
        (3, 1, "merge", "spelling_variant"),
        (4, 1, "merge", "similar_products"),
        (5, 1, "keep_separate", "different_products"),
        (6, 1, "keep_separate", "other_main_category"),
        (7, 1, "merge", "shared_products"),
        (8, 1, "merge", "unused_duplicate"),
    ]


def test_merge_counts_and_name_similarity_match_brute_force(spark, any_dir):
    suggestions = queries.taxonomy_merge_suggestions(spark, any_dir).collect()
    category_keys = {
        key for row in suggestions for key in (row.category_key, row.target_key)
    }
    ids_by_category = defaultdict(set)
    term_freq = {key: Counter() for key in category_keys}
    query = "SELECT category_key, product_id, product_name FROM bridge_product_category NATURAL LEFT JOIN dim_product"
    for key, product_id, name in set(run_sql(any_dir, query).fetchall()):
        ids_by_category[key].add(product_id)
        tokens = re.findall(r"(?:[^\W_]|[\u0900-\u097f])+", (name or "").lower())
        term_freq.get(key, Counter()).update(
            {token for token in tokens if re.fullmatch(r"\D{2,}", token)}
        )
    doc_freq = Counter(term for counts in term_freq.values() for term in counts)

    def build_tfidf_vector(key: int) -> dict[str, float]:
        weights = {
            term: tf * math.log1p(len(category_keys) / doc_freq[term])
            for term, tf in term_freq[key].items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    assert len({row.category_key for row in suggestions}) == len(suggestions)
    for row in suggestions:
        source = ids_by_category[row.category_key]
        target = ids_by_category[row.target_key]
        assert (row.products, row.target_products, row.shared_products) == (
            len(source),
            len(target),
            len(source & target),
        )
        assert (-len(target), row.target_key) < (-len(source), row.category_key)
        target_vector = build_tfidf_vector(row.target_key)
        cosine = sum(
            weight * target_vector.get(term, 0)
            for term, weight in build_tfidf_vector(row.category_key).items()
        )
        assert row.name_similarity == pytest.approx(cosine, abs=1e-4)

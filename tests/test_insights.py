"""Example-based tests for the report's rounding, thresholds and sort order."""

from shelfline.functions.retail import Buckets, DealRule
from shelfline.insights import categories as by_category
from shelfline.insights import platform
from shelfline.insights import products as by_product
from tests.support import categories, facts, products, rows_of


def test_value_scores(spark):
    fact = facts(
        spark,
        {"rating": 4.5, "rating_count": 107_687, "discounted_price": 209},
        {"rating": 4.4, "rating_count": 426_973, "discounted_price": 219},
        {"discounted_price": 0},
    )
    tables = (fact, products(spark, "cable", "hdmi", "free"), categories(spark, "A"))
    deals = by_product.best_deals(*tables)
    gems = by_product.hidden_gems(*tables)
    assert rows_of(deals, "product_name", "value_score") == [
        ("free", None),
        ("hdmi", 8578.453),
        ("cable", 2318.6196),
    ]
    assert rows_of(gems, "product_name", "value_index") == [
        ("free", None),
        ("cable", 2318.6196),
    ]


def test_percentages_and_means_round_half_away_from_zero(spark):
    rows_a = [
        {"rating": 4.5 if index < 3 else 4, "rating_count": 0 if index else 23_333}
        for index in range(7)
    ]
    rows_b = [
        {
            "category_key": 2,
            "rating": 4.5 if index < 10 else 4,
            "rating_count": 0 if index else 407_289,
        }
        for index in range(24)
    ]
    quality_df = by_category.get_highest_quality(
        facts(spark, *rows_a, *rows_b), categories(spark, "A", "B")
    )
    assert rows_of(quality_df, "pct_high_rated", "avg_reviews") == [
        (42.86, 3333.29),
        (41.67, 16970.38),
    ]


def test_mean_just_below_midpoint_rounds_down(spark):
    fact = facts(spark, *[{"rating": 4.01}] * 10_000, *[{"rating": 4}] * 10_001)
    assert rows_of(
        platform.compute_overview(fact, categories(spark, "A")), "platform_avg_rating"
    ) == [(4.0,)]


def test_categories_rank_by_rounded_rating_and_require_five_products(spark):
    higher_mean = [
        {"rating": rating, "rating_count": 1}
        for rating in (4.39, 4.39, 4.38, 4.38, 4.38)
    ]
    more_reviews = [
        {"category_key": 2, "rating": rating} for rating in (4.37, 4.38) * 3
    ]
    too_few = [{"category_key": 3, "rating": 5}] * 4
    scores = by_category.build_scorecard(
        facts(spark, *higher_mean, *more_reviews, *too_few), categories(spark, *"ABC")
    )
    assert rows_of(by_category.get_best_rated(scores), "category", "avg_rating") == [
        ("B", 4.38),
        ("A", 4.38),
    ]


def test_shared_leaf_counts_as_one_category_but_two_paths(spark):
    fact = facts(spark, {}, {"category_key": 2}, {})
    dimension = categories(spark, "Z|X", "A|X")
    assert rows_of(platform.compute_overview(fact, dimension), "total_categories") == [
        (1,)
    ]
    assert rows_of(by_category.get_top_paths_by_product_count(fact, dimension)) == [
        ("Z|X", 2),
        ("A|X", 1),
    ]


def test_rating_distribution_sorts_case_insensitively_and_rounds_half_up(spark):
    fact = facts(
        spark, {"rating": 4.5}, {"rating": 4.4}, {"category_key": 2, "rating": 2.5}
    )
    distribution = by_category.rating_distribution(
        fact, categories(spark, "AVx", "Aux")
    )
    assert rows_of(distribution) == [("Aux", 3, 1), ("AVx", 4, 1), ("AVx", 5, 1)]


def test_fifty_percent_discount_is_in_high_bucket_but_below_deal_cutoff(spark):
    fact = facts(spark, {"discount_percentage": 50})
    dimension = categories(spark, "A")
    assert rows_of(platform.discount_vs_rating(fact), "discount_range") == [
        ("High Discount (50%+)",)
    ]
    assert rows_of(platform.compute_overview(fact, dimension), "pct_high_discount") == [
        (0,)
    ]
    assert by_product.best_deals(fact, products(spark, "mug"), dimension).isEmpty()
    assert (
        by_product.best_deals(
            fact, products(spark, "mug"), dimension, DealRule(discount_above=40)
        ).count()
        == 1
    )


def test_buckets_include_lower_bound_and_nulls_fall_in_last_bucket(spark):
    fact = facts(
        spark, *({"discounted_price": price} for price in (9.99, 10, 20, None))
    )
    segments = platform.price_segments(fact, Buckets((10, 20), ("a", "b", "c")))
    assert rows_of(segments, "price_segment", "product_count") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]

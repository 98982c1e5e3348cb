"""Test threshold boundaries against hand-computed or brute-force results. Invalid rows are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from shelfline import schema
from shelfline.history import indexes, observations, prices, trends
from shelfline.insights import categories as by_category
from shelfline.insights import platform
from shelfline.insights import products as by_product
from shelfline.listings.parsing import parse_listings
from shelfline.listings.rules import parse_valid_listings
from shelfline.merchandising import (
    alternatives,
    attention,
    benchmarks,
    promotions,
    taxonomy,
)
from shelfline.merchandising.variants import group_product_variants
from shelfline.quality import exports, feed
from shelfline.quality.drift import detect_feed_drift
from shelfline.quality.markers import audit_missing_markers
from shelfline.quality.profile import profile_columns
from shelfline.quality.star import find_inconsistent_products
from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.sources.tables import Warehouse
from shelfline.warehouse.star import reconcile_row_counts, build_weighted_bridge
from tests.support import (
    assert_same_rows,
    categories,
    facts,
    listings,
    products,
    rows_of,
    create_table_df,
)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def history(spark, columns: str, *rows: tuple):
    """Build a history DataFrame from tuples of product ID, day offset and values for `columns`."""
    dated_rows = [
        (product_id, day(offset), *values) for product_id, offset, *values in rows
    ]
    return facts(
        spark,
        *make_rows(f"product_id ingestion_date {columns}", *dated_rows),
        table=schema.HISTORY,
    )


def assert_rows(df, columns: str, *expected: tuple):
    assert_same_rows(rows_of(df, *columns.split()), list(expected))


class TestHistory:
    def test_velocity_baseline_is_latest_observation_at_least_28_days_old(self, spark):
        rows = [("A", 0, 1), ("A", 2, 10), ("A", 3, 50), ("A", 30, 66)]
        rows += [
            ("too new", 3, 0),
            ("too new", 30, 9),
            ("still", 0, 5),
            ("still", 30, 5),
        ]
        result = trends.review_velocity(
            history(spark, "rating_count", *rows), categories(spark, "Home")
        )
        assert_rows(
            result, "product_id reviews_gained days reviews_per_day", ("A", 56, 28, 2.0)
        )

    def test_inflated_discount_must_exceed_50_percent_and_uses_30_day_lookback(
        self, spark
    ):
        later_rows = [
            ("in", 30, 100, 300, 51),
            ("old", 31, 100, 300, 51),
            ("half", 9, 100, 300, 50),
        ]
        later_rows += [("cheaper", 9, 99.99, 300, 51), ("not raised", 9, 100, 200, 51)]
        rows = [
            *later_rows,
            *((product_id, 0, 100, 200, 50) for product_id, *_ in later_rows),
        ]
        result = prices.inflated_discounts(
            history(spark, "discounted_price actual_price discount_percentage", *rows)
        )
        assert_rows(
            result, "product_id prior_low_price prior_high_list_price", ("in", 100, 200)
        )

    def test_inflated_discounts_use_latest_load_with_nulls_and_duplicates(self, spark):
        early, late = (
            datetime(2024, month, 1, tzinfo=timezone.utc) for month in (2, 3)
        )
        snapshots = [(0, 100, 200, 50, early), (7, 100, 300, 67, early)]
        rows = [
            (product_id, *values)
            for product_id in ("A", None, "no past", "no discount")
            for values in snapshots
        ]
        rows += [("A", 0, 90, 250, 64, late), ("no past", 0, 0, 200, 50, late)]
        rows += [("no discount", 7, 100, 300, None, late)]
        history_df = history(
            spark,
            "discounted_price actual_price discount_percentage loaded_at",
            *rows,
            *rows,
        )
        expected = [("A", 90, 250), (None, 100, 200)]
        assert_rows(
            prices.inflated_discounts(history_df),
            "product_id prior_low_price prior_high_list_price",
            *expected,
        )
        assert prices.inflated_discounts(history_df.limit(0)).isEmpty()

    def test_price_change_of_exactly_10_percent_counts_as_cut_or_rise(self, spark):
        snapshots = ((0, 0), (2, 10), (6, 50))
        rows = [
            (str(p), n, p if n else 100, reviews)
            for p in (90, 90.01, 109.99, 110)
            for n, reviews in snapshots
        ]
        result = prices.compute_price_cut_uplift(
            history(spark, "discounted_price rating_count", *rows)
        )
        expected = [("cut", 1, 5, 10), ("steady", 2, 5, 10), ("rise", 1, 5, 10)]
        assert_rows(result, "price_move cases rate_before rate_after", *expected)

    @pytest.fixture
    def three_runs(self, spark):
        rows = [
            ("A", 0, 100, 1),
            ("A", 7, 100, 2),
            ("A", 14, 400, 2),
            ("B", 0, 10, 1),
            ("B", 14, 10, 1),
        ]
        return history(
            spark,
            "discounted_price category_key",
            *rows,
            ("C", 7, 20, 1),
            ("C", 14, 20, 1),
        )

    def test_price_periods_end_on_price_change(self, three_runs):
        expected = [
            ("A", day(0), day(14), 2),
            ("A", day(14), None, 1),
            ("B", day(0), None, 2),
            ("C", day(7), None, 2),
        ]
        assert_rows(
            prices.build_price_periods(three_runs),
            "product_id valid_from valid_to observations",
            *expected,
        )

    def test_catalog_churn_and_forward_fill(self, three_runs):
        expected = [
            (day(0), 2, 2, 0, 0, 0, 0),
            (day(7), 2, 1, 1, 0, 1, 1),
            (day(14), 3, 0, 2, 1, 0, 0),
        ]
        assert_rows(trends.compute_catalog_churn(three_runs), "*", *expected)
        filled_df = observations.forward_fill_gaps(three_runs).filter("carried")
        assert_rows(
            filled_df, "product_id ingestion_date observed_on", ("B", day(7), day(0))
        )

    def test_forward_fill_uses_latest_load_with_nulls_and_duplicates(self, spark):
        early, late = (
            datetime(2024, month, 1, tzinfo=timezone.utc) for month in (2, 3)
        )
        rows = [
            ("A", 0, None, late),
            ("A", 0, 1, early),
            ("A", 14, 2, early),
            ("B", 7, 3, None),
        ]
        rows += [(None, 0, 4, early), (None, 14, 5, early)]
        filled_df = observations.forward_fill_gaps(
            history(spark, "rating loaded_at", *rows, *rows)
        )
        expected = [
            ("A", 0, 0, None),
            ("A", 7, 0, None),
            ("A", 14, 14, 2),
            ("B", 7, 7, None),
        ]
        expected += [(None, 0, 0, 4), (None, 7, 0, 4), (None, 14, 14, 5)]
        dated_rows = [
            (product_id, day(run), day(observed), rating)
            for product_id, run, observed, rating in expected
        ]
        assert_rows(
            filled_df, "product_id ingestion_date observed_on rating", *dated_rows
        )
        assert observations.forward_fill_gaps(
            history(spark, "rating").limit(0)
        ).isEmpty()

    def test_assortment_change_affects_mean_price_but_not_chained_index(
        self, spark, three_runs
    ):
        category_df = categories(spark, "Home|A", "Home|B")
        trend_df = trends.kpi_trend(three_runs, category_df)
        index_df = indexes.compute_chained_index(three_runs, category_df)
        assert_rows(
            trend_df,
            "avg_selling_price products_change",
            (55, None),
            (60, 0),
            (143.33, 1),
        )
        assert_rows(
            index_df, "matched_products price_index", (0, 100.0), (1, 100.0), (2, 200.0)
        )

    def test_latest_observation_ignores_late_correction_of_older_date(self, spark):
        early, late, latest = (
            datetime(2024, month, 1, tzinfo=timezone.utc) for month in (2, 3, 4)
        )
        history_df = history(
            spark,
            "rating loaded_at",
            ("A", 7, 1, early),
            ("A", 7, None, late),
            ("A", 0, 3, latest),
        )
        assert_rows(
            observations.get_latest_observations(history_df),
            "ingestion_date rating",
            (day(7), None),
        )


class TestMerchandising:
    @pytest.fixture
    def crowd(self):
        rng = random.Random(4)
        choices = (
            [1, 1, 2],
            [0, 10, 15, 15.01, 20, 22.5, 30, 45],
            [0, 2.55, 2.56, 4, 5],
            [0, 99, 100, 150, 900],
        )
        rows = [(f"P{i}", *map(rng.choice, choices)) for i in range(120)]
        return rows, make_rows(
            "product_id category_key discounted_price rating rating_count", *rows
        )

    def test_upsells_match_brute_force(self, spark, crowd):
        rows, overrides = crowd

        def find_upsell(key, price, rating):
            candidates = [
                (-r, p, pid)
                for pid, k, p, r, n in rows
                if k == key and r > rating and n >= 100
            ]
            return min(
                (c for c in candidates if price < c[1] <= 1.5 * price), default=[None]
            )[-1]

        expected = [
            (pid, find_upsell(key, price, rating))
            for pid, key, price, rating, _ in rows
            if price > 0
        ]
        assert_rows(
            alternatives.find_upsell_alternatives(facts(spark, *overrides)),
            "product_id upsell_id",
            *expected,
        )

    def test_pareto_frontier_matches_brute_force(self, spark, crowd):
        rows, overrides = crowd
        points = {
            pid: (key, -price, rating, n)
            for pid, key, price, rating, n in rows
            if min(price, rating, n) > 0
        }

        def dominates(left, right):
            return (
                left != right
                and left[0] == right[0]
                and all(a >= b for a, b in zip(left, right))
            )

        expected = [
            (pid,)
            for pid, point in points.items()
            if not any(dominates(other, point) for other in points.values())
        ]
        assert_rows(
            alternatives.compute_price_rating_frontier(facts(spark, *overrides)),
            "product_id",
            *expected,
        )

    def test_variant_families_match_brute_force_connected_components(self, spark):
        rng = random.Random(5)
        stems = ["", *map(str, range(60))]
        images = [None, "", *"abcdefghij"]
        match_keys = {
            f"P{i}": (rng.choice(stems), rng.choice(images)) for i in range(60)
        }
        families = {product: {product} for product in match_keys}
        for left_id, left_keys in match_keys.items():
            for right_id, right_keys in match_keys.items():
                if any(
                    left_key and left_key == right_key
                    for left_key, right_key in zip(left_keys, right_keys)
                ):
                    families.update(
                        dict.fromkeys(
                            merged := families[left_id] | families[right_id], merged
                        )
                    )
        rows = [
            (product, f" {stem} ({product})", image)
            for product, (stem, image) in match_keys.items()
        ]
        result = group_product_variants(
            create_table_df(
                spark,
                schema.PRODUCTS,
                make_rows("product_id product_name img_link", *rows),
            )
        )
        assert_rows(
            result,
            "*",
            *(
                (product, min(family), len(family))
                for product, family in families.items()
            ),
        )

    def test_price_outliers_require_over_5x_deviation_from_median_and_five_products(
        self, spark
    ):
        rows = [
            *((1, price) for price in (19.99, 20, 100, 500, 500.01)),
            *((2, price) for price in (1, 1, 1, 99)),
        ]
        fact_df = facts(spark, *make_rows("category_key discounted_price", *rows))
        outliers_df = benchmarks.find_price_outliers(fact_df, categories(spark, *"AB"))
        assert_rows(outliers_df, "product_id direction", ("P1", "low"), ("P5", "high"))

    def test_weighted_rating_shrinks_toward_mean_with_few_reviews(self, spark):
        fact_df = facts(
            spark,
            *make_rows(
                "rating rating_count",
                (5, 25),
                (4.5, 900),
                (4.5, 900),
                (2, 100),
                (0, 50),
            ),
        )
        expected = [(4.2, 3), (4.45, 1), (4.45, 1), (3, 4)]
        assert_rows(
            benchmarks.rank_by_weighted_rating(fact_df),
            "weighted_rating overall_rank",
            *expected,
        )

    def test_review_concentration_80_percent_threshold_is_inclusive(self, spark):
        fact_df = facts(
            spark, *({"rating_count": count} for count in (50, 30, 19, 1, None, -5))
        )
        assert_rows(
            attention.compute_review_concentration(fact_df, categories(spark, "A")),
            "*",
            ("A", 6, 100, 2, 50),
        )

    def test_new_products_are_benchmarked_against_median_of_at_least_five_peers(
        self, spark
    ):
        peers_df = facts(
            spark,
            *({"rating": rating} for rating in (1, 2, 4, 5, 5)),
            *[{"category_key": 2}] * 4,
        )
        benchmarks_df = benchmarks.compute_category_benchmarks(
            peers_df, categories(spark, "A", "B")
        )
        new_rows = [
            ("meets", "A", "4"),
            ("below", "A", "3.999"),
            ("unrated", "A", None),
            ("no_benchmark", "B", "5"),
        ]
        valid_df = parse_valid_listings(
            listings(spark, {}, *make_rows("product_id category rating", *new_rows))
        )
        result = benchmarks.benchmark_new_products(
            valid_df, products(spark, "Old"), benchmarks_df
        )
        assert_rows(
            result,
            "product_id verdict",
            *((verdict, verdict) for verdict, _, _ in new_rows),
        )

    def test_featured_deal_and_cross_sell_threshold_boundaries(self, spark):
        deals = [
            (1, 4, 100, 50.01, 10),
            (1, 3.99, 100, 60, 10),
            (1, 4, 99, 60, 10),
            (1, 4, 100, 50, 10),
        ]
        gems = [
            (2, 4.5, 500, 0, 1000),
            (2, 4.49, 500, 0, 10),
            (2, 4.5, 499, 0, 10),
            (2, 4.5, 500, 0, 1000.01),
        ]
        columns = (
            "category_key rating rating_count discount_percentage discounted_price"
        )
        fact_df = facts(spark, *make_rows(columns, *deals, *gems))
        category_df = categories(spark, "A|X", "A|Y")
        featured_df = promotions.select_featured_deals(
            fact_df, products(spark, *"abcdefgh"), category_df
        )
        assert_rows(featured_df, "product_id value_score", ("P1", 40))
        assert_rows(
            promotions.recommend_cross_sell_gems(fact_df, category_df),
            "*",
            *((f"P{n}", 1, "P5", 2.25) for n in range(1, 5)),
        )

    def test_overlap_and_rollup_with_product_in_two_categories(self, spark):
        bridge_df = create_small_dataframe(
            spark, [("P1", 1), ("P1", 2), ("P2", 1), ("P3", 1)], schema.BRIDGE.ddl
        )
        category_df = categories(spark, "A|X", "A|Y")
        assert_rows(
            taxonomy.category_overlap(bridge_df, category_df),
            "shared_products overlap",
            (1, 1 / 3),
        )
        tree_df = taxonomy.roll_up_category_tree(
            bridge_df, category_df, facts(spark, {}, {})
        )
        assert_rows(
            tree_df,
            "node_path products total_reviews",
            ("A", 3, 1200),
            ("A|X", 3, 1200),
            ("A|Y", 1, 600),
        )


class TestReports:
    def test_most_reviewed_products_are_exact_when_top_facts_are_orphaned(self, spark):
        for orphan_count in (1, 50):
            fact_df = facts(
                spark,
                *(
                    {"rating_count": count}
                    for count in (1, None, 2, 2, *[9] * orphan_count)
                ),
            )
            top_df = by_product.get_most_reviewed_products(
                fact_df, products(spark, *"abcd"), limit=2
            )
            assert rows_of(top_df, "product_name", "rating_count") == [
                ("b", None),
                ("c", 2),
            ]

    def test_rating_histogram_bin_boundaries(self, spark):
        fact_df = facts(
            spark, *({"rating": rating} for rating in (None, 0.49, 0.5, 5, 5.01, -1))
        )
        non_empty_bins_df = platform.compute_rating_histogram(fact_df).filter(
            "product_count > 0"
        )
        assert_rows(non_empty_bins_df, "*", (0, 0.5, 2), (0.5, 1, 1), (4.5, 5, 1))

    def test_category_reports_by_leaf_and_depth(self, spark):
        poor = {"rating": 2, "rating_count": 1, "discount_percentage": 5}
        good = {"category_key": 2, "rating_count": 10}
        fact_df = facts(spark, *[poor] * 5, *[good] * 5)
        category_df = categories(spark, "A|X", "Y", "B|X", "Z")
        assert rows_of(
            by_category.get_worst_rated(
                by_category.build_scorecard(fact_df, category_df)
            ),
            "category",
        ) == [("X",), ("Y",)]
        assert rows_of(
            by_category.get_most_reviewed_categories(fact_df, category_df)
        ) == [("Y", 50), ("X", 5)]
        assert_rows(
            by_category.get_above_average_categories(fact_df, category_df),
            "category",
            ("Y",),
        )
        assert_rows(
            by_category.compute_coverage(fact_df, category_df), "*", (4, 2, 3, 2)
        )
        assert_rows(
            by_category.compute_quality_by_depth(fact_df, category_df),
            "*",
            (1, 5, 4.5, 10),
            (2, 5, 2, 1),
        )


class TestFeedChecks:
    def test_duplicate_and_rejected_rows_are_reconciled(self, spark):
        raw_df = listings(
            spark,
            {},
            {"discounted_price": "100.0"},
            {"category": "B", "rating": "5"},
            {"rating": "5.004"},
        )
        assert_rows(
            feed.find_rule_violations(parse_listings(raw_df)),
            "src_order rule",
            (4, "rating_range"),
        )
        assert_rows(
            feed.find_duplicate_products(parse_listings(raw_df)),
            "*",
            ("P1", 4, 1, 2, 1, 1),
        )
        bridge_df = build_weighted_bridge(parse_valid_listings(raw_df))
        assert_rows(
            bridge_df,
            "*",
            ("P1", "Home|Mugs", 2, False, 0.5),
            ("P1", "B", 1, True, 0.5),
        )
        assert [
            count for (count,) in rows_of(reconcile_row_counts(raw_df), "row_count")
        ] == [4, 1, 2, 1, 1, 1, 1]

    def test_discount_mismatch_tolerance_is_one_percentage_point(self, spark):
        raw_df = listings(
            spark,
            *({"discount_percentage": text} for text in ("58.99", "59", "61", "61.01")),
        )
        findings_df = feed.find_discount_mismatches(parse_listings(raw_df))
        assert_rows(
            findings_df, "src_order finding", (1, "understated"), (4, "overstated")
        )

    def test_profile_counts_invalid_values_as_present(self, spark):
        text_df = create_small_dataframe(
            spark, [("junk",), ("N/A",), ("\xa0",)], "text string"
        )
        assert_rows(profile_columns(text_df), "*", ("text", "string", 3, 2, 33.33))

    def test_additional_missing_markers_recover_some_listings_and_reject_others(
        self, spark
    ):
        overrides = [
            {"rating_count": "many"},
            {"rating_count": "many", "actual_price": "$5"},
            {"product_name": "None"},
        ]
        raw_df = listings(
            spark,
            *overrides,
            {"rating": " NaN", "img_link": "NA"},
            {"rating": " ", "category": "NULL"},
        )
        assert_rows(
            audit_missing_markers(raw_df),
            "*",
            ("rating_count", "many", "marker", 2, 0, 1),
            ("actual_price", "$5", "junk", 1, 0, 0),
            ("product_name", "None", "marker", 1, 1, 0),
            ("rating", " NaN", "junk", 1, 1, 1),
            ("img_link", "NA", "marker", 1, 1, 1),
            ("category", "NULL", "marker", 1, 1, 0),
        )

    def test_wrong_price_unit_is_flagged_as_drift_with_sufficient_sample_size(
        self, spark
    ):
        paths = ["A"] * 6 + ["B"] * 5 + ["New"]
        valid_df = parse_valid_listings(
            listings(
                spark, *({"category": path, "discounted_price": "1"} for path in paths)
            )
        )
        result = detect_feed_drift(
            valid_df,
            facts(spark, *[{}] * 6, *[{"category_key": 2}] * 5),
            categories(spark, "A", "B"),
        )
        expected = [("A", 1, True), ("B", 1, False), ("New", None, True)]
        assert_rows(
            result.filter("measure = 'discounted_price'"),
            "cat_l1 distance drifted",
            *expected,
        )


class TestConstraints:
    SOUND = {
        schema.PRODUCT_EXPORT: {"product_id": "P", "product_name": "Mug"},
        schema.CATEGORY_EXPORT: {
            "category_key": "7",
            "category_path": "A",
            "cat_depth": "1",
            "cat_l1": "A",
        },
        schema.BRIDGE_EXPORT: {"product_id": "P", "category_key": "007"},
        schema.FACT_EXPORT: {
            "product_id": "P",
            "category_key": "7",
            "ingestion_date": "2024-02-29",
        },
    }

    def lines(self, spark, get_overrides):
        """Build a DataFrame per export table: a valid line 0, then one line per override in `get_overrides(table)`."""

        def build_export_df(table):
            records = (
                self.SOUND[table] | override for override in [{}, *get_overrides(table)]
            )
            rows = [
                (line_no, *map(record.get, table.columns))
                for line_no, record in enumerate(records)
            ]
            return create_small_dataframe(
                spark,
                rows,
                "line_no bigint"
                + "".join(f", {name} string" for name in table.columns),
            )

        return {table: build_export_df(table) for table in schema.EXPORTS}

    def test_detects_nulls_in_every_required_column(self, spark):
        export_dfs = self.lines(
            spark,
            lambda table: [
                dict.fromkeys(table.columns),
                dict.fromkeys(table.columns, ""),
            ],
        )
        expected = [
            (table.name, 1, name)
            for table, record in self.SOUND.items()
            for name in record
            if name != "cat_l1"
        ]
        assert_rows(exports.find_not_null_violations(export_dfs), "*", *expected)

    def test_detects_duplicates_in_every_primary_and_unique_key(self, spark):
        distinct_keys = {"product_id": "p", "category_key": "x", "category_path": "a"}
        export_dfs = self.lines(
            spark, lambda _: [{"category_key": "07"}, distinct_keys]
        )
        expected = [
            ("pk_product", "P"),
            ("pk_category", "7"),
            ("uq_category_path", "A"),
            ("pk_bridge", "P|7"),
        ]
        assert_rows(
            exports.find_duplicate_keys(export_dfs),
            "*",
            *((*key, 2, 0) for key in expected),
        )

    def test_detects_orphans_for_every_foreign_key(self, spark):
        export_dfs = self.lines(
            spark,
            lambda table: [{"product_id": "P ", "category_key": "8"}]
            * bool(table.references),
        )
        violations = (("product_id", "P "), ("category_key", "8"))
        expected = [
            (table, 1, *violation)
            for table in ("export_bridge", "export_fact")
            for violation in violations
        ]
        assert_rows(exports.find_foreign_key_violations(export_dfs), "*", *expected)

    def test_detects_type_violations_at_boundary_values(self, spark):
        cases = {
            "product_id": ("🌟" * 50, "x" * 51, "too_long"),
            "cat_leaf": ("x" * 255, "x" * 256, "too_long"),
            "actual_price": ("99999999.994", "99999999.995", "out_of_range"),
            "rating": ("999.994", "999.995", "out_of_range"),
            "rating_count": ("2147483647", "2147483648", "out_of_range"),
            "ingestion_date": ("2024-02-29", "2023-02-29", "malformed"),
        }
        export_dfs = self.lines(
            spark,
            lambda _: [{name: case[i] for name, case in cases.items()} for i in (0, 1)],
        )
        expected = [
            (2, name, cases[name][2])
            for table in schema.EXPORTS
            for name in table.columns
            if name in cases
        ]
        assert_rows(
            exports.find_type_violations(export_dfs),
            "line_no column_name problem",
            *expected,
        )

    def test_detects_each_hierarchy_violation(self, spark):
        export_dfs = self.lines(
            spark,
            lambda _: [
                {"cat_l1": None, "cat_l2": "A"},
                {"cat_l2": ""},
                {"category_path": "A|A"},
            ],
        )
        violations_df = exports.find_hierarchy_violations(
            export_dfs[schema.CATEGORY_EXPORT]
        )
        assert_rows(
            violations_df,
            "line_no rule",
            (1, "level_parent"),
            (2, "depth"),
            (3, "path_depth"),
        )

    def test_detects_each_cross_table_inconsistency(self, spark):
        fact_df = facts(
            spark,
            *make_rows("product_id category_key", ("P1", 9), ("P1", 9), ("P2", 1)),
        )
        bridge_df = create_small_dataframe(
            spark, [("P1", 9), ("P3", 1)], schema.BRIDGE.ddl
        )
        findings_df = find_inconsistent_products(
            Warehouse(
                products(spark, *"abc"), categories(spark, "A"), bridge_df, fact_df
            )
        )
        p2_findings = (
            ("P2", finding)
            for finding in ("no_bridge", "fact_not_bridged", "leaf_mismatch")
        )
        assert_rows(
            findings_df,
            "product_id finding",
            ("P1", "many_facts"),
            *p2_findings,
            ("P3", "no_fact"),
        )

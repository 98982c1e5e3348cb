"""Test the models on holdout data or against single-node reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfline import schema
from shelfline.history.indexes import compute_like_for_like_levels
from shelfline.history.queries import like_for_like_price_levels
from shelfline.models import queries
from shelfline.models.category_classifier import classify_catalog, classify_names
from shelfline.models.expectations import (
    predict_list_prices,
    predict_high_rating_probability,
)
from shelfline.models.price_tiers import fit_price_tiers
from shelfline.models.rating_regression import fit_rating_regression
from shelfline.models.review_forecast import backtest
from shelfline.models.segments import segment_products
from shelfline.sources.tables import DataFolder
from shelfline.sql_definitions import load_sql_definition
from tests.support import (
    assert_same_rows,
    categories,
    facts,
    products,
    rows_of,
    run_sql,
)

COMPLETE_ROWS_FILTER = "rating > 0 AND discounted_price > 0 AND discount_percentage IS NOT NULL AND rating_count >= 0"


def query_with_categories(
    folder: str, definition_name: str, condition: str
) -> pd.DataFrame:
    sql = f"FROM ({load_sql_definition(definition_name)}) JOIN dim_category USING (category_key) WHERE {condition}"
    return run_sql(folder, sql).df()


def group_by_main_category(pdf: pd.DataFrame):
    for category, group in pdf.groupby("cat_l1", dropna=False):
        yield (category if isinstance(category, str) else None), group


def held_out(result: pd.DataFrame, has_label: pd.Series) -> pd.DataFrame:
    assert not result.held_out[~has_label].any()
    assert 0.15 <= result.held_out[has_label].mean() <= 0.25
    return result[result.held_out]


class TestSupervisedModels:
    def test_classifier_is_accurate_and_saved_model_matches(
        self, spark, data_dir, tmp_path
    ):
        classified_df = queries.category_classifier(spark, data_dir, str(tmp_path))
        result = classified_df.toPandas()
        holdout = held_out(result, result.label.notna())
        assert (holdout.predicted == holdout.label).mean() >= 0.75
        assert result.confidence.between(0, 1).all() and set(result.predicted) <= set(
            result.label.dropna()
        )

        rescored_df = classify_names(
            DataFolder(spark, data_dir).products, str(tmp_path)
        )
        columns = ("product_id", "predicted", "confidence")
        assert_same_rows(
            rows_of(rescored_df, *columns), rows_of(classified_df, *columns)
        )

    def test_list_price_model_beats_median_baseline(self, spark, data_dir):
        result = queries.list_price_model(spark, data_dir).toPandas()
        holdout = held_out(result, result.actual_price > 0)
        median = result.actual_price[
            (result.actual_price > 0) & ~result.held_out
        ].median()
        errors = [
            np.abs(np.log(y_pred / holdout.actual_price)).mean()
            for y_pred in (holdout.expected_price, median)
        ]
        assert errors[0] <= 0.7 * errors[1]

    def test_high_rating_model_meets_auc_and_calibration_thresholds(
        self, spark, data_dir
    ):
        result = queries.high_rating_model(spark, data_dir).toPandas()
        holdout = held_out(result, result.high_rated.notna())
        y_true = holdout.high_rated.to_numpy(bool)
        y_prob = holdout.probability.to_numpy()
        auc = (y_prob[y_true][:, None] > y_prob[~y_true]).mean()
        assert auc >= 0.65
        assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.08)

    def test_holdout_labels_do_not_leak_into_predictions(self, spark, awkward_dir):
        data = DataFolder(spark, awkward_dir)
        original_df = predict_list_prices(data.products, data.fact, data.categories)
        is_holdout = col("product_id").isin(
            [row.product_id for row in original_df.where("held_out").collect()]
        )
        altered_df = data.fact.withColumn(
            "actual_price", when(is_holdout, 7).otherwise(col("actual_price"))
        )
        refitted_df = predict_list_prices(data.products, altered_df, data.categories)
        columns = ("product_id", "expected_price")
        assert dict(rows_of(refitted_df, *columns)) == pytest.approx(
            dict(rows_of(original_df, *columns))
        )

    @pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
    def test_edge_case_products_get_valid_predictions(self, spark, request, folder):
        folder = request.getfixturevalue(folder)
        expected = len(
            query_with_categories(
                folder,
                "newest_facts",
                "product_id IN (SELECT product_id FROM dim_product)",
            )
        )
        classified_df = queries.category_classifier(spark, folder).where(
            "confidence BETWEEN 0 AND 1"
        )
        assert (
            classified_df.dropna(subset="predicted").count()
            == DataFolder(spark, folder).products.count()
        )
        assert (
            queries.list_price_model(spark, folder)
            .where("expected_price BETWEEN 0.01 AND 1e8")
            .count()
            == expected
        )
        assert (
            queries.high_rating_model(spark, folder)
            .where("probability BETWEEN 0 AND 1")
            .count()
            == expected
        )

    def test_handles_constant_labels_and_empty_vocabulary(self, spark, tmp_path):
        tables = (
            products(spark, *"123456"),
            facts(spark, *[{}] * 6),
            categories(spark, "Home"),
        )
        assert set(rows_of(classify_catalog(*tables, str(tmp_path)), "predicted")) == {
            ("Home",)
        }
        assert [
            row.expected_price for row in predict_list_prices(*tables).collect()
        ] == pytest.approx([250] * 6)
        assert set(
            rows_of(
                predict_high_rating_probability(*tables, str(tmp_path)), "probability"
            )
        ) == {(1.0,)}

    def test_scoring_works_in_session_with_observed_metrics(self, spark, awkward_dir):
        session = spark.newSession()
        session.range(1).observe(Observation(), F.count("*")).collect()
        for query in (
            queries.high_rating_model,
            queries.list_price_model,
            queries.product_segments,
        ):
            assert query(session, awkward_dir).collect()


class TestRatingRegression:
    @pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
    def test_matches_numpy_least_squares(self, spark, request, folder):
        folder = request.getfixturevalue(folder)
        pdf = query_with_categories(folder, "newest_facts", COMPLETE_ROWS_FILTER)
        log_features = (
            np.log(pdf.discounted_price),
            np.log1p(pdf.rating_count.astype(float)),
        )
        design_matrix = np.column_stack(
            [np.ones(len(pdf)), pdf.discount_percentage, *log_features, pdf.cat_depth]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, pdf.rating)

        result = queries.rating_drivers(spark, folder).toPandas()
        assert list(result.term) == [
            "intercept",
            "discount",
            "log_price",
            "log_reviews",
            "depth",
        ]
        assert list(result.coefficient) == pytest.approx(coefficients, rel=1e-8)
        assert set(result.product_count) == {len(pdf)}
        assert result.r_squared[0] == pytest.approx(
            1 - rss / len(pdf) / pdf.rating.var(ddof=0)
        )

    @pytest.mark.parametrize(
        "fault",
        ["no rows", "too few rows", "constant rating", "constant term", "collinear"],
    )
    def test_degenerate_input_returns_null_coefficients(self, spark, fault):
        rows = [
            {
                "category_key": 1 if fault == "constant term" else 1 + i % 2,
                "rating": 4.1 if fault == "constant rating" else 1 + i % 5,
                "discounted_price": 1 + i,
                "discount_percentage": i * i % 7,
                "rating_count": i if fault == "collinear" else i % 3,
            }
            for i in range({"no rows": 0, "too few rows": 4}.get(fault, 30))
        ]
        result = fit_rating_regression(
            facts(spark, *rows), categories(spark, "A", "A|B")
        )
        assert (
            rows_of(result, "coefficient", "product_count", "r_squared")
            == [(None, len(rows), None)] * 5
        )


class TestSegments:
    def test_segments_are_compact_and_distances_are_to_centroids(self, spark, any_dir):
        pdf = run_sql(
            any_dir,
            f"FROM ({load_sql_definition('newest_facts')}) WHERE {COMPLETE_ROWS_FILTER}",
        ).df()
        result = (
            queries.product_segments(spark, any_dir).toPandas().set_index("product_id")
        )
        assert sorted(result.index) == sorted(pdf.product_id)

        pdf = pdf.set_index("product_id").loc[result.index]
        log_features = (
            np.log(pdf.discounted_price),
            np.log1p(pdf.rating_count.astype(float)),
        )
        features = pd.concat(
            [*log_features, pdf.discount_percentage, pdf.rating], axis=1
        )
        scaled = (features - features.mean()) / features.std(ddof=0)
        centroids = scaled.groupby(result.segment).mean()
        distances = np.linalg.norm(
            scaled.to_numpy() - centroids.loc[result.segment].to_numpy(), axis=1
        )
        assert list(result.distance) == pytest.approx(list(distances), abs=1e-9)
        if len(pdf) >= 1000:
            nearest = np.linalg.norm(
                scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
            ).argmin(axis=1)
            assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
            assert (nearest + 1 == result.segment).mean() >= 0.95
            assert (distances**2).mean() <= 2.2

    def test_identical_products_share_a_segment(self, spark):
        assert (
            rows_of(segment_products(facts(spark, {}, {}, {})), "segment", "distance")
            == [(1, 0)] * 3
        )

    def test_handles_fewer_distinct_points_than_segments(self, spark):
        segmented_df = segment_products(facts(spark, {}, {}, {"rating": 2}))
        assert sorted(set(rows_of(segmented_df, "segment", "distance"))) == [
            (1, 0),
            (2, 0),
        ]


class TestPriceTiers:
    def test_matches_reference_kmeans(self, spark, any_dir):
        expected = []
        for category, group in group_by_main_category(
            query_with_categories(any_dir, "newest_facts", "discounted_price > 0")
        ):
            prices = group.discounted_price.to_numpy()
            tiers = np.digitize(prices, [500, 2000, 5000]) + 1
            for _ in range(20):
                centroids = pd.Series(np.log(prices)).groupby(tiers).mean()
                tiers = centroids.index[
                    np.abs(np.log(prices)[:, None] - centroids.to_numpy()).argmin(
                        axis=1
                    )
                ]
            for tier, tier_prices in pd.Series(prices).groupby(tiers):
                geometric_mean = np.exp(np.log(tier_prices).mean())
                expected.append(
                    (
                        category,
                        tier,
                        len(tier_prices),
                        tier_prices.min(),
                        tier_prices.max(),
                        geometric_mean,
                    )
                )
        assert_same_rows(rows_of(queries.fitted_price_tiers(spark, any_dir)), expected)

    def test_ties_are_assigned_to_lower_tier(self, spark):
        fact_df = facts(
            spark, *({"discounted_price": price} for price in (400, 600, 1350))
        )
        tiers_df = fit_price_tiers(fact_df, categories(spark, "A"), iterations=1)
        assert sorted(rows_of(tiers_df, "tier", "max_price")) == [(1, 600), (2, 1350)]


class TestPriceLevels:
    @pytest.mark.usefixtures("as_on_a_cluster")
    def test_matches_fixed_effects_regression(self, spark, any_dir):
        expected = {}
        for category, group in group_by_main_category(
            query_with_categories(any_dir, "observations", "discounted_price > 0")
        ):
            date_dummies = pd.get_dummies(group.ingestion_date)
            design_matrix = np.hstack(
                [date_dummies.iloc[:, 1:], pd.get_dummies(group.product_id)]
            ).astype(float)
            effects = [
                0,
                *np.linalg.lstsq(design_matrix, np.log(group.discounted_price))[0],
            ]
            for day, effect in zip(date_dummies, effects):
                expected[category, day.date(), date_dummies[day].sum()] = 100 * np.exp(
                    effect
                )
        levels = {
            row[:3]: row[3]
            for row in rows_of(like_for_like_price_levels(spark, any_dir))
        }
        assert levels == pytest.approx(expected, rel=1e-9)

    def test_dates_disconnected_from_base_date_have_null_level(self, spark):
        observations = [
            ("A", 1, 100),
            ("A", 3, 50),
            ("B", 3, 10),
            ("B", 2, 30),
            ("C", 4, 5),
            ("C", 5, 6),
            ("D", 1, 9),
        ]
        rows = [
            {
                "product_id": product_id,
                "ingestion_date": date(2024, 1, day),
                "discounted_price": price,
            }
            for product_id, day, price in observations
        ]
        history_df = facts(spark, *rows, {"category_key": 2}, table=schema.HISTORY)
        levels_df = compute_like_for_like_levels(
            history_df, categories(spark, "Home", "Lone")
        ).orderBy("ingestion_date")
        assert [row.price_level for row in levels_df.collect()] == pytest.approx(
            [100, 150, 50, None, None, 100]
        )


class TestReviewForecast:
    def test_beats_last_value_baseline(self, spark, data_dir):
        result = queries.review_count_forecast(spark, data_dir).toPandas()
        log_counts = np.log1p(
            result[["forecast_count", "last_count", "actual_count"]].clip(lower=0)
        )
        errors = log_counts.sub(log_counts.actual_count, axis=0).abs().mean()
        assert len(result) >= 1000 and errors.forecast_count <= 0.8 * errors.last_count

    def test_covers_products_with_prior_review_count(self, spark, any_dir):
        expected_sql = f"""
            SELECT product_id, f.ingestion_date, arg_max(o.rating_count, o.ingestion_date), f.rating_count
            FROM ({load_sql_definition("newest_facts")}) f JOIN ({load_sql_definition("observations")}) o USING (product_id)
            WHERE o.ingestion_date < f.ingestion_date AND o.rating_count IS NOT NULL AND f.rating_count IS NOT NULL
            GROUP BY ALL"""
        result = queries.review_count_forecast(spark, any_dir).where(
            "forecast_count BETWEEN 0 AND 1e18"
        )
        assert_same_rows(
            rows_of(result.drop("forecast_count")),
            run_sql(any_dir, expected_sql).fetchall(),
        )

    def test_extrapolates_constant_rate_after_review_purge_without_lookahead(
        self, spark
    ):
        counts_by_day = {1: 100, 4: 130, 7: 20, 10: 50, 12: None, 17: 9000}
        rows = [
            {
                "product_id": "P1",
                "ingestion_date": date(2024, 1, day),
                "rating_count": count,
            }
            for day, count in counts_by_day.items()
        ]
        forecast = backtest(
            facts(spark, *rows, table=schema.HISTORY), facts(spark, {})
        ).first()
        assert (forecast.last_count, forecast.forecast_count) == (
            50,
            pytest.approx(120),
        )

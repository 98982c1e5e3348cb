"""Tests that approximate queries stay within their error bounds, compared with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from shelfline.history.queries import approx_price_quantiles
from shelfline.listings import sketches
from shelfline.listings.queries import (
    approx_distinct_products,
    approx_frequent_products,
)
from shelfline.sql_definitions import load_sql_definition
from tests.support import run_sql


def assert_frequent_products(result_df, exact_counts: Counter):
    total = sum(exact_counts.values())
    reported = {row.product_id: row for row in result_df.collect()}
    assert {
        product for product, count in exact_counts.items() if count >= 0.005 * total
    } <= set(reported)
    for product, row in reported.items():
        assert exact_counts[product] >= 0.004 * total
        assert abs(row.approx_listings - exact_counts[product]) <= 0.001 * total
        assert row.total_listings == total


def test_distinct_products(spark, any_dir):
    exact_sql = f"""
        SELECT levels[1], scrape_date, count(*), count(DISTINCT product_id)
        FROM ({load_sql_definition("parsed_listings")})
        WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL AND cat_depth > 0
        GROUP BY CUBE (levels[1], scrape_date)
        HAVING count(*) > 0"""
    expected = {
        (category, day): counts
        for category, day, *counts in run_sql(any_dir, exact_sql).fetchall()
    }
    estimated = approx_distinct_products(spark, any_dir).collect()
    assert len(estimated) == len(expected)
    for row in estimated:
        listing_count, product_count = expected[row.cat_l1, row.scrape_date]
        assert row.listings == listing_count
        assert abs(row.approx_products - product_count) <= max(2, 0.05 * product_count)


def test_high_cardinality_sketches_merge_without_double_counting(spark):
    feed = spark.range(600_000).select(
        (col("id") % 200_000).cast("string").alias("product_id"),
        lit("Home|Mugs").alias("category_path"),
        timestamp_seconds("id").alias("scraped_at"),
    )
    total = sketches.rollup_distinct_products(sketches.reach_summaries(feed)).filter(
        "cat_l1 IS NULL AND scrape_date IS NULL"
    )
    assert total.first().approx_products == pytest.approx(200_000, rel=0.05)


def test_frequent_products(spark, any_dir):
    ids = run_sql(
        any_dir, f"SELECT product_id FROM ({load_sql_definition('parsed_listings')})"
    ).fetchall()
    counts = Counter(product for (product,) in ids if product is not None)
    assert_frequent_products(approx_frequent_products(spark, any_dir), counts)


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark, order):
    id_expr = "CASE WHEN id < 1000 THEN 'in' WHEN id < 1799 THEN 'out' WHEN id < 70000 THEN 'hot' ELSE string(id) END"
    feed = spark.range(200_000, numPartitions=2).sortWithinPartitions(expr(order))
    feed = feed.selectExpr(f"{id_expr} AS product_id")
    counts = Counter({"in": 1000, "out": 799, "hot": 68_201}) + Counter(
        map(str, range(70_000, 200_000))
    )
    assert_frequent_products(sketches.find_frequent_products(feed), counts)


def test_price_quantiles(spark, any_dir):
    exact_sql = f"""
        SELECT cat_l1, ingestion_date, list(discounted_price::DOUBLE ORDER BY discounted_price)
        FROM ({load_sql_definition("observations")}) JOIN dim_category USING (category_key)
        WHERE discounted_price IS NOT NULL
        GROUP BY ALL"""
    groups = {
        (category, day): prices
        for category, day, prices in run_sql(any_dir, exact_sql).fetchall()
    }
    estimates = defaultdict(list)
    for row in approx_price_quantiles(spark, any_dir).orderBy("percentile").collect():
        prices = groups[row.cat_l1, row.ingestion_date]
        assert row.observations == len(prices) and row.price in prices
        assert (
            100 * bisect_left(prices, row.price) / len(prices) <= row.percentile + 0.5
        )
        assert (
            100 * bisect_right(prices, row.price) / len(prices) >= row.percentile - 0.5
        )
        estimates[row.cat_l1, row.ingestion_date].append(row.price)
    assert estimates.keys() == groups.keys()
    assert all(
        len(prices) == 6 and prices == sorted(prices) for prices in estimates.values()
    )

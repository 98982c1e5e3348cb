"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfline.listings.rules import WAREHOUSE_RULES, parse_valid_listings
from shelfline.operators.joins import join_null_safe
from shelfline.plans.archive import deduplicate_history
from shelfline.registry import get_named_queries
from shelfline.sources.deliveries import (
    parse_raw_listings,
    read_deliveries,
    split_records,
)
from shelfline.sources.tables import DataFolder
from shelfline.warehouse.merge import append_missing_rows

QUERIES = get_named_queries()
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_predicate_pushdown_and_column_pruning(spark, data_dir, explain):
    plan = explain(QUERIES["best_deals"](spark, data_dir), "formatted")
    for pushed_filter in (
        "GreaterThanOrEqual(rating,4.00)",
        "GreaterThanOrEqual(rating_count,100)",
    ):
        assert pushed_filter in plan
    assert "ReadSchema: struct<category:string>" in explain(
        QUERIES["category_repeat_leaf"](spark, data_dir)
    )
    top_categories_plan = explain(QUERIES["top_categories_by_reviews"](spark, data_dir))
    assert (
        "ReadSchema: struct<category_key:bigint,rating_count:int>"
        in top_categories_plan
    )


@pytest.mark.parametrize(
    "name",
    ["clean_listing_numbers", "quality_gate", "check_listing_rules", "table_summary"],
)
def test_parsing_prunes_unused_text_columns(spark, data_dir, explain, name):
    assert "img_link" not in explain(QUERIES[name](spark, data_dir), "formatted")


def test_filtering_does_not_duplicate_parse_expressions(spark, data_dir, explain):
    data = DataFolder(spark, data_dir)
    assert (
        explain(parse_valid_listings(data.listings, WAREHOUSE_RULES)).count(
            "regexp_extract("
        )
        == 5
    )
    deliveries_plan = explain(
        parse_valid_listings(parse_raw_listings(split_records(data.deliveries)))
    )
    assert (
        deliveries_plan.count("regexp_extract("),
        deliveries_plan.count("regexp_extract_all("),
    ) == (5, 3)


def test_parsing_codegen_stays_under_jit_limit(spark, data_dir, explain, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    data = DataFolder(spark, data_dir)
    for raw_df in (data.listings, parse_raw_listings(split_records(data.deliveries))):
        sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            explain(parse_valid_listings(raw_df, WAREHOUSE_RULES), "codegen"),
        )
        assert 0 < max(map(int, sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    "name",
    [
        "build_dim_product",
        "featured_deals_by_category",
        "review_velocity",
        "popular_products",
    ],
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(
    spark, data_dir, explain, name
):
    plan = explain(QUERIES[name](spark, data_dir))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Window [")
        > 0
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if re.search("insights|quality", query.__module__)
    ],
)
def test_reports_and_checks_avoid_forced_broadcasts_and_python_udfs(
    spark, data_dir, explain, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas|Arrow",
        explain(QUERIES[name](spark, data_dir)),
    )


def test_joining_group_aggregates_splits_skewed_partition(spark, explain, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "nullif(if(id % 2 = 0, 0, id), 7) AS key", "hash(id) AS x"
    )
    joined_df = join_null_safe(df, df.groupBy("key").agg(F.max("x")), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in explain(joined_df)


def test_popular_products_pushes_down_review_count_filter(spark, data_dir, explain):
    plan = explain(QUERIES["popular_products"](spark, data_dir), "formatted")
    assert re.search(r"PushedFilters: .*IsNull\(rating_count\)", plan)
    assert plan.count("dim_product.parquet") == 1


def test_history_deduplication_uses_one_shuffle(spark, data_dir, explain):
    assert (
        explain(deduplicate_history(DataFolder(spark, data_dir).history)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("name", ["fill_snapshot_gaps", "inflated_discounts"])
def test_timelines_use_one_shuffle_with_partition_count_scaled_to_input(
    spark, data_dir, explain, configure, name
):
    def get_shuffle_partition_count() -> int:
        plan = explain(QUERIES[name](spark, data_dir))
        assert plan.count("Exchange") == 1
        assert plan.rindex("Sort ") < plan.index(
            "HashAggregate"
        ), "Loads must be folded before they are sorted."
        return int(re.search(r"hashpartitioning\(product_id#\d+, (\d+)\)", plan)[1])

    baseline_count = get_shuffle_partition_count()
    configure({"spark.sql.files.maxPartitionBytes": "10k"})
    assert get_shuffle_partition_count() > baseline_count


def test_refresh_does_not_aggregate_bridge_or_scan_it_for_result(
    spark, awkward_dir, explain
):
    data = DataFolder(spark, awkward_dir)
    assert "Aggregate" not in explain(append_missing_rows(data.bridge, data.fact))
    assert "bridge" not in explain(
        QUERIES["warehouse_refresh"](spark, awkward_dir), "formatted"
    )


def test_feed_parsing_does_not_shuffle(spark, data_dir, explain):
    assert "Exchange" not in explain(QUERIES["clean_listing_numbers"](spark, data_dir))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_reading_large_csv_does_not_shuffle_lines(spark, explain, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "feed.csv").write_text(
        "product_id,product_name\n" + 'A,"two\nlines"\n' * 300
    )
    plan = explain(read_deliveries(spark, str(tmp_path)))
    assert plan.count("FileScan text") == 1
    assert plan.count("Exchange") == plan.count("BroadcastExchange")

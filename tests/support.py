"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

from shelfline import schema
from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.sql_definitions import load_sql_definition

# Force small inputs to use the same query plans as large ones: shuffle joins and many partitions.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
VALID_LISTING = {
    "scraped_at": datetime(2024, 1, 20, 12, tzinfo=timezone.utc),
    "product_id": "P1",
    "product_name": "Mug",
    "category": "Home|Mugs",
    "discounted_price": "₹100",
    "actual_price": "₹250",
    "discount_percentage": "60%",
    "rating": "4.2",
    "rating_count": "150",
    "img_link": "https://example.com/i/1.jpg",
    "product_link": "https://example.com/p/1",
}
VALID_FACT = {
    "category_key": 1,
    "discounted_price": 100,
    "actual_price": 250,
    "discount_percentage": 60,
    "rating": 4.5,
    "rating_count": 600,
    "ingestion_date": date(2024, 1, 17),
    "loaded_at": datetime(2024, 1, 17, tzinfo=timezone.utc),
}


def create_table_df(
    spark: SparkSession, table: schema.Table, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name, converting numbers to Decimal for decimal columns."""

    def get_field_value(row: dict, field: schema.Field):
        raw_value = row.get(field.name)
        return (
            Decimal(str(raw_value))
            if raw_value is not None and field.sql_type.startswith("decimal")
            else raw_value
        )

    return create_small_dataframe(
        spark,
        [tuple(get_field_value(row, field) for field in table.fields) for row in rows],
        table.ddl,
    )


def listings(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw listing per override dict, using valid defaults and numbering `src_order` from 1."""
    rows = [
        {"src_order": number, **VALID_LISTING, **override}
        for number, override in enumerate(overrides, start=1)
    ]
    return create_table_df(spark, schema.LISTINGS, rows)


def facts(
    spark: SparkSession, *overrides: dict, table: schema.Table = schema.FACT
) -> DataFrame:
    """Create one fact row per override dict, using valid defaults and product IDs P1, P2 and so on."""
    rows = [
        {"product_id": f"P{number}", **VALID_FACT, **override}
        for number, override in enumerate(overrides, start=1)
    ]
    return create_table_df(spark, table, rows)


def categories(spark: SparkSession, *paths: str) -> DataFrame:
    """Create a category dimension with keys 1, 2 and so on."""
    rows = []
    for key, path in enumerate(paths, start=1):
        levels = path.split("|")
        attributes = {
            "category_key": key,
            "category_path": path,
            "cat_leaf": levels[-1],
            "cat_depth": len(levels),
        }
        rows.append(attributes | dict(zip(schema.LEVEL_COLUMNS, levels)))
    return create_table_df(spark, schema.CATEGORIES, rows)


def products(spark: SparkSession, *names: str) -> DataFrame:
    """Create a product dimension with IDs P1, P2 and so on."""
    rows = [
        {"product_id": f"P{number}", "product_name": name}
        for number, name in enumerate(names, start=1)
    ]
    return create_table_df(spark, schema.PRODUCTS, rows)


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting decimals to floats and timestamps to naive UTC datetimes."""
    return [
        tuple(map(_normalize_value, row))
        for row in frame.select(*columns or ["*"]).collect()
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle bytes its jobs wrote."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its jobs read from files."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a statement in DuckDB, registering a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.execute(statement)


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-11)
    return one == other


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql_definition(
    result_df: DataFrame, name: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame matches the output of the named SQL definition run against `data_dir`."""
    expected = run_sql(data_dir, load_sql_definition(name))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(rows_of(result_df), expected.fetchall(), ordered)

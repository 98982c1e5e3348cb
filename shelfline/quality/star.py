"""Constraint and consistency checks for the typed star schema."""

import logging
from collections import defaultdict
from collections.abc import Container, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from shelfline.errors import DataQualityError
from shelfline.functions.labels import explode_matching_labels
from shelfline.operators.selection import union_all
from shelfline.sources.tables import Tables, Warehouse

logger = logging.getLogger(__name__)


def find_constraint_violations(tables: Tables) -> DataFrame:
    """Return one row per unique or foreign key constraint and `key_value` that violates it.

    A unique key is violated by a value that is duplicated or contains a null. Rows are counted per value and table
    with an aggregation, which avoids joins and partially aggregates hot keys before the shuffle. All single-column
    keys share one scan of each table. Each composite key is scanned separately; otherwise a task would hold its
    values in addition to those of its individual columns.
    """
    tables_by_key = defaultdict(dict)
    checks_by_key = defaultdict(dict)
    for table, df in tables.items():
        row_count = col(table.name)
        for constraint, columns in table.keys.items():
            tables_by_key[columns][table.name] = df
            checks_by_key[columns][constraint] = (row_count > 1) | (
                (row_count > 0) & _has_null(columns)
            )
        for column, parent in table.references.items():
            columns = (column,)
            tables_by_key[columns] |= {table.name: df, parent.name: tables[parent]}
            is_orphan = (col(parent.name) == 0) | _has_null(columns)
            checks_by_key[columns][f"fk_{table.name}_{column}"] = (
                row_count > 0
            ) & is_orphan

    counts_df = _count_single_column_keys(tables, tables_by_key)
    conditions = {}
    key_values = []
    for key_no, columns in enumerate(tables_by_key):
        if len(columns) > 1:
            composite_df = _count_rows_per_table(
                tables_by_key[columns], columns
            ).withColumn("key_no", lit(key_no))
            counts_df = counts_df.unionByName(composite_df, allowMissingColumns=True)
        is_key = col("key_no") == key_no
        conditions |= {
            constraint: is_key & is_violated
            for constraint, is_violated in checks_by_key[columns].items()
        }
        key_values.append(when(is_key, to_json(struct(*columns))))
    return counts_df.filter(reduce(or_, conditions.values())).select(
        explode_matching_labels(conditions).alias("constraint_name"),
        coalesce(*key_values).alias("key_value"),
    )


def _has_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def _count_rows_per_table(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count the rows for each distinct value of `columns`, with one count column named after each table."""
    keys_df = union_all(
        df.select(*columns, lit(name).alias("holder")) for name, df in tables.items()
    )
    return keys_df.groupBy(*columns).agg(
        *(count_if(col("holder") == name).alias(name) for name in tables)
    )


def _count_single_column_keys(
    tables: Tables, tables_by_key: Mapping[tuple[str, ...], Container[str]]
) -> DataFrame:
    """Run `_count_rows_per_table` on all single-column keys at once. `key_no` is the key's index in `tables_by_key`."""
    keys = {
        key_no: columns[0]
        for key_no, columns in enumerate(tables_by_key)
        if len(columns) == 1
    }
    unpivoted_dfs = {}
    for table, df in tables.items():
        table_keys = {
            key_no: column
            for key_no, column in keys.items()
            if table.name in tables_by_key[(column,)]
        }
        if table_keys:
            stack_args = ", ".join(
                f"{key_no}, string({column})" for key_no, column in table_keys.items()
            )
            unpivoted_dfs[table.name] = df.selectExpr(
                f"stack({len(table_keys)}, {stack_args}) AS (key_no, value)"
            )
    types = {field.name: field.sql_type for table in tables for field in table.fields}
    typed_columns = {
        column: when(col("key_no") == key_no, col("value")).cast(types[column])
        for key_no, column in keys.items()
    }
    return _count_rows_per_table(unpivoted_dfs, ["key_no", "value"]).withColumns(
        typed_columns
    )


def assert_constraints(tables: Tables, predecessor: Tables | None = None) -> None:
    """Raise `DataQualityError` if any unique or foreign key constraint is violated.

    Violations that already existed in `predecessor` are only logged, so that they don't block every refresh.
    """
    violations_df = find_constraint_violations(tables)
    summary = _format_violations(violations_df)
    if summary and predecessor:
        logger.warning("The warehouse breaks constraints: %s.", summary)
        summary = _format_violations(
            violations_df.subtract(find_constraint_violations(predecessor))
        )
    if summary:
        raise DataQualityError(f"The warehouse breaks constraints: {summary}.")


def _format_violations(violations_df: DataFrame) -> str:
    counts = violations_df.groupBy("constraint_name").count().collect()
    return ", ".join(f"{name} ({count})" for name, count in sorted(counts))


def find_inconsistent_products(warehouse: Warehouse) -> DataFrame:
    """Return one row per product and cross-table inconsistency that the constraints do not cover."""
    key_columns = ["product_id", "category_key"]
    keys_df = warehouse.fact.select(
        *key_columns, lit(True).alias("in_fact")
    ).unionByName(warehouse.bridge.select(*key_columns, lit(False).alias("in_fact")))
    key_counts_df = keys_df.groupBy(*key_columns).agg(
        count_if("in_fact").alias("facts"), count_if(~col("in_fact")).alias("links")
    )
    # Wrap the leaf in a struct to distinguish a null leaf from an unmatched category after the left join.
    leaves_df = warehouse.categories.select(
        "category_key", struct("cat_leaf").alias("leaf")
    )
    fact_leaf = when(col("facts") > 0, col("leaf"))
    product_stats_df = (
        key_counts_df.join(leaves_df, "category_key", "left")
        .groupBy("product_id")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.sum("links").alias("bridge_rows"),
            bool_or(col("links") == 0).alias("unbridged"),
            F.min(fact_leaf).alias("first_leaf"),
            F.max(fact_leaf).alias("last_leaf"),
        )
    )
    product_leaf = struct("cat_leaf")
    finding = explode_matching_labels(
        {
            "no_fact": col("fact_rows") == 0,
            "many_facts": col("fact_rows") > 1,
            "no_bridge": col("bridge_rows") == 0,
            "fact_not_bridged": col("unbridged"),
            "leaf_mismatch": (col("first_leaf") != product_leaf)
            | (col("last_leaf") != product_leaf),
        }
    )
    return (
        warehouse.products.join(product_stats_df, "product_id", "left")
        .fillna(0, ["fact_rows", "bridge_rows"])
        .select("product_id", finding.alias("finding"), "fact_rows", "bridge_rows")
    )

"""Validate text exports against the constraints of their target tables.

Each constraint check takes a mapping from an export's table definition in `shelfline.schema` to its lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    struct,
)

from shelfline.functions import paths
from shelfline.functions.labels import explode_matching_labels
from shelfline.functions.strict_types import type_problem, strict_cast
from shelfline.operators.joins import join_null_safe
from shelfline.operators.selection import union_all
from shelfline.schema import CATEGORY_EXPORT, LEVEL_COLUMNS, Table
from shelfline.sources.tables import Tables


def _line_location_columns(table: Table) -> list[Column]:
    return [lit(table.name).alias("table_name"), col("line_no")]


def find_not_null_violations(exports: Tables) -> DataFrame:
    """Return one row per null value in a required column."""

    def check_table(table: Table, lines_df: DataFrame) -> DataFrame:
        null_conditions = {
            field.name: col(field.name).isNull()
            for field in table.fields
            if field.required
        }
        return lines_df.select(
            *_line_location_columns(table),
            explode_matching_labels(null_conditions).alias("column_name"),
        )

    return union_all(
        check_table(table, lines_df) for table, lines_df in exports.items()
    )


def find_type_violations(exports: Tables) -> DataFrame:
    """Return one row per value that violates the length, format or range of its column."""

    def check_table(table: Table, lines_df: DataFrame) -> DataFrame:
        field_checks = [
            struct(
                lit(field.name).alias("column_name"),
                type_problem(field).alias("problem"),
                col(field.name).alias("value"),
            )
            for field in table.fields
            if field.sql_type != "string" or field.max_length
        ]
        return lines_df.select(
            *_line_location_columns(table), inline(array(*field_checks))
        ).filter(col("problem").isNotNull())

    return union_all(
        check_table(table, lines_df) for table, lines_df in exports.items()
    )


def find_duplicate_keys(exports: Tables) -> DataFrame:
    """Return one row per unique constraint and duplicated value. Keys are compared after casting, so 007 equals 7."""

    def select_key_values(table: Table, constraint: str) -> DataFrame:
        key_columns = table.keys[constraint]
        typed_df = exports[table].select(
            "line_no", *(strict_cast(table[name]).alias(name) for name in key_columns)
        )
        key_value = concat_ws("|", *(col(name).cast("string") for name in key_columns))
        return typed_df.dropna().select(
            lit(constraint).alias("constraint_name"),
            key_value.alias("key_value"),
            "line_no",
        )

    return (
        union_all(
            select_key_values(table, constraint)
            for table in exports
            for constraint in table.keys
        )
        .groupBy("constraint_name", "key_value")
        .agg(count("*").alias("copies"), F.min("line_no").alias("first_line_no"))
        .filter(col("copies") > 1)
    )


def find_foreign_key_violations(exports: Tables) -> DataFrame:
    """Return one row per non-null foreign key value with no match in the parent export."""

    def select_foreign_keys(child: Table, column: str) -> DataFrame:
        return exports[child].select(
            *_line_location_columns(child),
            lit(column).alias("column_name"),
            col(column).alias("value"),
            strict_cast(child[column]).alias("key"),
        )

    def find_orphans(column: str, parent: Table) -> DataFrame:
        child_tables = [
            child for child in exports if child.references.get(column) is parent
        ]
        child_keys_df = union_all(
            select_foreign_keys(child, column) for child in child_tables
        ).filter(col("value").isNotNull())
        parent_keys_df = (
            exports[parent]
            .select(strict_cast(parent[column]).alias("key"))
            .dropna()
            .distinct()
        )
        return join_null_safe(child_keys_df, parent_keys_df, ["key"], "left_anti").drop(
            "key"
        )

    foreign_keys = dict.fromkeys(
        reference for table in exports for reference in table.references.items()
    )
    return union_all(find_orphans(column, parent) for column, parent in foreign_keys)


def find_hierarchy_violations(category_lines_df: DataFrame) -> DataFrame:
    """Return one row per category line and violated consistency rule for its levels, depth and path."""
    levels = [col(name) for name in LEVEL_COLUMNS]
    depth = strict_cast(CATEGORY_EXPORT["cat_depth"])

    def differs_from_depth(count_column: str) -> Column:
        return coalesce(depth != col(count_column), lit(True))

    missing_parent_conditions = [
        child.isNotNull() & parent.isNull() for parent, child in zip(levels, levels[1:])
    ]
    violated_rule = explode_matching_labels(
        {
            "level_parent": greatest(*missing_parent_conditions),
            "depth": differs_from_depth("level_count"),
            "path_depth": differs_from_depth("path_pieces"),
        }
    )
    with_counts_df = category_lines_df.withColumns(
        {
            "level_count": sum(level.isNotNull().cast("int") for level in levels),
            "path_pieces": array_size(paths.pieces(col("category_path"))),
        }
    )
    return with_counts_df.select(
        "line_no", violated_rule.alias("rule"), "level_count", "path_pieces"
    )

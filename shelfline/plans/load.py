"""Load text exports into typed warehouse tables, enforcing database-style constraints."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    map_from_arrays,
    when,
)

from shelfline.functions.labels import first_matching_label
from shelfline.functions.strict_types import type_problem, strict_cast
from shelfline.operators.joins import join_null_safe
from shelfline.operators.selection import optimization_barrier, union_all
from shelfline.runtime.actions import map_concurrently, run_concurrently
from shelfline.schema import EXPORTS, Table
from shelfline.sources.staging import staged
from shelfline.sources.tables import DataFolder, Tables, Warehouse, overwrite_parquet
from shelfline.sources.versions import Versions


def load_warehouse(exports: Tables, warehouse_dir: str) -> DataFrame:
    """Load the four exports as a new warehouse version and return each line's `outcome`.

    The tables contain exactly the 'loaded' lines and are registered as SQL views under their names.
    Rejected lines are written to `quarantine` alongside them. Every load starts from empty tables, so
    rerunning it creates no duplicates.
    """
    spark = exports[EXPORTS[0]].sparkSession
    with judged_exports(exports) as validated_exports, Versions(
        spark, warehouse_dir
    ).publish() as version_dir:
        warehouse = Warehouse(
            *(select_loaded_lines(table, validated_exports[table]) for table in EXPORTS)
        )
        written_warehouse, outcomes_df = run_concurrently(
            spark,
            lambda: DataFolder(spark, version_dir).write_warehouse(warehouse),
            lambda: write_load_outcomes(validated_exports, version_dir),
        )
    written_warehouse.register_views()
    return outcomes_df


@contextmanager
def judged_exports(exports: Tables) -> Iterator[Tables]:
    """Yield the four exports with the `outcome` from `validate_lines`, staged until the context exits.

    Dimensions are validated first, because the foreign key checks depend on them.
    """
    spark = exports[EXPORTS[0]].sparkSession
    validated_exports: dict[Table, DataFrame] = {}
    with ExitStack() as stack:

        def validate_export(table: Table) -> DataFrame:
            parent_dfs = {
                column: select_loaded_lines(parent, validated_exports[parent])
                for column, parent in table.references.items()
            }
            return stack.enter_context(
                staged(validate_lines(table, exports[table], parent_dfs))
            )

        dimension_tables = [table for table in EXPORTS if not table.references]
        child_tables = [table for table in EXPORTS if table.references]
        for tables in (dimension_tables, child_tables):
            validated_exports.update(
                zip(tables, map_concurrently(spark, validate_export, tables))
            )
        yield validated_exports


def write_load_outcomes(validated_exports: Tables, output_dir: str) -> DataFrame:
    """Write rejected lines to `quarantine` and every line's outcome to `outcomes`, and return the outcomes."""
    lines_df = union_all(
        _with_line_as_map(table, validated_exports[table]) for table in EXPORTS
    )
    outcomes_df, _ = run_concurrently(
        lines_df.sparkSession,
        lambda: overwrite_parquet(lines_df.drop("line"), f"{output_dir}/outcomes"),
        lambda: overwrite_parquet(
            lines_df.filter(col("outcome") != "loaded"), f"{output_dir}/quarantine"
        ),
    )
    return outcomes_df


def validate_lines(
    table: Table, lines_df: DataFrame, parent_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Add the first `outcome` that applies: 'not_null', 'type', 'duplicate', 'orphan' or 'loaded'.

    A line is a duplicate if it shares a unique key with an earlier line that passed the not-null and type
    checks. `parent_dfs` maps each foreign key column to the loaded rows of its parent table.
    """
    field_violation = first_matching_label(
        {
            "not_null": greatest(
                *(col(field.name).isNull() for field in table.fields if field.required)
            ),
            "type": coalesce(*map(type_problem, table.fields)).isNotNull(),
        }
    )
    typed_columns = {
        f"typed_{field.name}": strict_cast(field) for field in table.fields
    }
    validated_df = lines_df.withColumns(typed_columns).withColumn(
        "outcome", optimization_barrier(field_violation)
    )
    well_formed_df = validated_df.filter(col("outcome").isNull())

    for key_columns in table.keys.values():
        join_keys = [f"typed_{name}" for name in key_columns]
        key_counts_df = well_formed_df.groupBy(*join_keys).agg(
            F.min("line_no").alias("first_line_no"), count("*").alias("lines")
        )
        validated_df = join_null_safe(
            validated_df,
            key_counts_df.filter("lines > 1").drop("lines"),
            join_keys,
            "left",
        )
        duplicate_outcome = when(col("line_no") > col("first_line_no"), "duplicate")
        validated_df = validated_df.withColumn(
            "outcome", coalesce("outcome", duplicate_outcome)
        ).drop("first_line_no")

    for column, parent_df in parent_dfs.items():
        parent_keys_df = parent_df.select(
            col(column).alias(f"typed_{column}"), lit(True).alias("known")
        )
        validated_df = join_null_safe(
            validated_df, parent_keys_df, [f"typed_{column}"], "left"
        )
        orphan_outcome = when(col("known").isNull(), "orphan")
        validated_df = validated_df.withColumn(
            "outcome", coalesce("outcome", orphan_outcome)
        ).drop("known")

    return validated_df.select(
        *lines_df.columns, coalesce("outcome", lit("loaded")).alias("outcome")
    )


def select_loaded_lines(table: Table, validated_df: DataFrame) -> DataFrame:
    """Return the 'loaded' lines cast to their target types, with their `line_no`."""
    typed_columns = (strict_cast(field).alias(field.name) for field in table.fields)
    return validated_df.filter(col("outcome") == "loaded").select(
        "line_no", *typed_columns
    )


def _with_line_as_map(table: Table, validated_df: DataFrame) -> DataFrame:
    line_map = map_from_arrays(lit(table.columns), array(*table.columns))
    return validated_df.select(
        lit(table.name).alias("table_name"),
        "line_no",
        "outcome",
        line_map.alias("line"),
    )

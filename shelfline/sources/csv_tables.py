"""Read and write the star tables as UTF-8 CSV with headers, one directory per table, in a lossless dialect."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from shelfline.errors import DataQualityError
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.selection import optimization_barrier
from shelfline.runtime.actions import map_concurrently
from shelfline.schema import EXPORTS, STAR_TABLES, Table
from shelfline.sources.csv_records import list_files, read_records
from shelfline.sources.csv_syntax import (
    extract_fields,
    has_broken_quoting,
    has_complete_header,
    values_at_positions,
)
from shelfline.sources.filesystem import list_markers, set_marker
from shelfline.sources.tables import Tables

# Each file's `line_no` values are offset by its zero-based index within the table times this value.
LINES_PER_FILE = 10**12

# Quotes are escaped by doubling and backslashes are literal. An explicit line separator preserves carriage returns.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain line breaks, and mismatched headers across files raise an error.
_READ_OPTIONS = {"multiLine": True, "enforceSchema": False}


def write_csv_table(df: DataFrame, folder: str, table: Table) -> None:
    """Overwrite the table's CSV directory with the DataFrame."""
    df.select(*table.columns).write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        f"{folder}/{table.name}"
    )


def read_csv_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an exported table with its warehouse types. Columns are matched by name; empty strings become null."""
    raw_df = spark.read.options(**_CSV_OPTIONS, **_READ_OPTIONS).csv(
        f"{folder}/{table.name}"
    )
    return raw_df.select(
        *(col(field.name).cast(field.sql_type) for field in table.fields)
    )


@contextmanager
def exporting(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark the export in `folder` as incomplete until the `with` block succeeds."""
    sequence_no = len(list_markers(spark, f"{folder}/_progress"))
    set_marker(spark, f"{folder}/_progress", f"{sequence_no:09}_started")
    yield
    set_marker(spark, f"{folder}/_progress", f"{sequence_no + 1:09}_finished")


def read_csv_exports(spark: SparkSession, folder: str) -> Tables:
    """Read the four tables as raw strings for `load_warehouse`, from `<table>` directories or `<table>.csv` files.

    Large files are read in parallel. `line_no` orders records by file, then by position within the file. Raises
    `DataQualityError` if the export is incomplete, or if a file is missing a column or has malformed quoting.
    """
    if max(list_markers(spark, f"{folder}/_progress"), default="").endswith("started"):
        raise DataQualityError(
            f"The last export to {folder} did not finish, so its tables may be of different runs."
        )

    def read_raw_table(table: Table) -> DataFrame:
        path = f"{folder}/{table.name}{{,.csv}}"
        records_df = read_records(spark, path, table.columns)
        malformed_df = records_df.filter(
            ~has_complete_header() | has_broken_quoting(col("record"))
        )
        if malformed_file := malformed_df.agg(F.min("file_path")).first()[0]:
            raise DataQualityError(
                f"{malformed_file} lacks a column of {table.name} or has broken quoting."
            )
        values = col("values")
        return (
            records_df.filter("record_no IS NOT NULL")
            .join(broadcast_if_small(list_files(spark, path)), "file_path")
            .withColumn("fields", optimization_barrier(extract_fields(col("record"))))
            .withColumn(
                "values", optimization_barrier(values_at_positions(col("fields")))
            )
            .select(
                (col("file_no") * LINES_PER_FILE + col("record_no")).alias("line_no"),
                *(
                    nullif(values[index], lit("")).alias(name)
                    for index, name in enumerate(table.columns)
                ),
            )
        )

    return dict(zip(EXPORTS, map_concurrently(spark, read_raw_table, STAR_TABLES)))

"""Read delivered CSV files as raw listings, resolving columns from each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    replace,
    substring_index,
    transform,
)

from shelfline.functions.text import MISSING_MARKERS, present
from shelfline.operators.selection import optimization_barrier
from shelfline.schema import LISTING_COLUMNS
from shelfline.sources.csv_records import read_records
from shelfline.sources.csv_syntax import (
    extract_fields,
    has_broken_quoting,
    extract_records,
    values_at_positions,
    with_positions,
)

# Sort key for record arrival order. Files without a number in their name are ordered by path.
ARRIVAL_ORDER = ("file_id", "file_path", "record_no")

_FILE_ID_PATTERN = r"\A\D*?((?:(?<=_)-)?\d+)\D*\z"


def extract_file_id(file_name: Column) -> Column:
    """The number in a name such as 'listings_0042.csv' or its compressed form; null unless there is exactly one."""
    digits = regexp_extract(replace(file_name, lit(".bz2")), _FILE_ID_PATTERN, 1)
    return nullif(digits, lit("")).try_cast("bigint")


def with_file_identity(df: DataFrame) -> DataFrame:
    """Prepend `file_id` and `file_name` columns derived from `file_path`."""
    file_name = substring_index("file_path", "/", -1)
    return df.select(
        extract_file_id(file_name).alias("file_id"), file_name.alias("file_name"), "*"
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode each file's `csv_text` into one row per data record, with `record_no`, `record` and `positions`.

    A file without data records produces one row with a null `record_no`.
    """
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    return (
        files.select(
            *passthrough_columns, extract_records(col("csv_text")).alias("records")
        )
        .transform(with_positions, get("records", 0), LISTING_COLUMNS)
        .select(
            *passthrough_columns,
            "positions",
            posexplode_outer(F.slice("records", 2, array_size("records"))).alias(
                "index", "record"
            ),
        )
        .select(
            *passthrough_columns,
            "positions",
            (col("index") + 1).cast("bigint").alias("record_no"),
            "record",
        )
    )


def parse_listing_columns(
    records: DataFrame, missing_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Split each record into the listing columns as strings, converting missing values to null.

    `broken_quoting` flags a record whose malformed quotes may span other records; the 'quoting' rule rejects it.
    """
    passthrough_columns = [
        name for name in records.columns if name not in ("record", "positions")
    ]
    values = transform(
        values_at_positions(col("fields")), lambda text: present(text, missing_markers)
    )
    return (
        records.withColumn(
            "fields", optimization_barrier(extract_fields(col("record")))
        )
        .withColumns(
            {"values": values, "broken_quoting": has_broken_quoting(col("record"))}
        )
        .select(
            *passthrough_columns,
            *(col("values")[i].alias(name) for i, name in enumerate(LISTING_COLUMNS)),
            "broken_quoting",
        )
    )


def parse_raw_listings(
    records: DataFrame, missing_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Parse each data record into a raw listing."""
    return parse_listing_columns(
        records.filter(col("record_no").isNotNull()), missing_markers
    )


def read_deliveries(
    spark: SparkSession, folder: str, missing_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read raw listings from a CSV file or folder, including `file_name` and the `ARRIVAL_ORDER` columns."""
    return parse_raw_listings(
        with_file_identity(read_records(spark, folder, LISTING_COLUMNS)),
        missing_markers,
    )

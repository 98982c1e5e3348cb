"""Profile the data type and completeness of each column in a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from shelfline.functions.rounding import rounded_percent
from shelfline.functions.text import is_missing


def _column_stats(column_name: str, data_type: str) -> Column:
    column = col(f"`{column_name}`")
    return struct(
        lit(column_name).alias("column_name"),
        lit(data_type).alias("data_type"),
        count("*").alias("row_count"),
        count_if(
            is_missing(column) if data_type == "string" else column.isNull()
        ).alias("missing_count"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in a single pass. Blank strings and missing-value markers count as missing."""
    stats = array(*(_column_stats(name, data_type) for name, data_type in df.dtypes))
    pct_complete = rounded_percent(
        col("row_count") - col("missing_count"), col("row_count")
    )
    return (
        df.agg(stats.alias("counts"))
        .select(inline("counts"))
        .withColumn("pct_complete", pct_complete)
    )

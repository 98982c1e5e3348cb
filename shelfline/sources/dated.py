"""Write Parquet tables partitioned by snapshot date, using dynamic partition overwrite."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

DATE_COLUMN = "ingestion_date"
# The directory name Spark uses for a null partition value.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_dates(rows: DataFrame, path: str) -> None:
    """Overwrite the date partitions present in `rows`, leaving all other partitions untouched."""
    # Rebalancing avoids small files within each date and splits dates that are too large for one task.
    writer = rows.hint("rebalance", DATE_COLUMN).write.partitionBy(DATE_COLUMN)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_or_clear_dates(
    rows: DataFrame, path: str, dates: Iterable[date | None]
) -> None:
    """Like `replace_dates`, but also truncate the partitions for any of `dates` not present in `rows`."""
    replace_dates(rows, path)
    written_dates = {row[0] for row in rows.select(DATE_COLUMN).distinct().collect()}
    for partition_date in set(dates) - written_dates:
        empty_df = rows.drop(DATE_COLUMN).limit(0)
        empty_df.write.mode("overwrite").parquet(
            f"{path}/{DATE_COLUMN}={partition_date or _NULL_DATE_PARTITION}"
        )

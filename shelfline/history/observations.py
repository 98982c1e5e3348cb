"""Deduplicate the raw history, which includes corrections and duplicate loads, to one row per product and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
)

from shelfline.operators.selection import first_per_group, latest_per_group
from shelfline.schema import FACT, MEASURES

SNAPSHOT_KEY = ("product_id", "ingestion_date")
# Each task buffers its observations three times: in the partial aggregate, the final aggregate and the window sort.
_TASKS_PER_INPUT_PARTITION = 4


def repartition_by_product(history_df: DataFrame) -> DataFrame:
    """Repartition a stored history by product so that `observations` and per-product windows share one shuffle.

    The partition count scales with the input. All loads of a product go to one task, where `observations`
    aggregates them incrementally, so only one row per date is buffered and sorted.
    """
    return history_df.repartition(
        _TASKS_PER_INPUT_PARTITION * max(history_df.rdd.getNumPartitions(), 1),
        "product_id",
    )


def observations(history_df: DataFrame) -> DataFrame:
    """Deduplicate by product and date, keeping the most recently loaded row."""
    return latest_per_group(history_df, SNAPSHOT_KEY, by="loaded_at").drop("loaded_at")


def get_latest_observations(history_df: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each product's latest date, with the fact table's columns."""
    newest_first = [desc("ingestion_date"), desc("loaded_at")]
    return first_per_group(history_df, ["product_id"], newest_first).select(
        *FACT.columns
    )


def product_date_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by ingestion date."""
    return Window.partitionBy("product_id").orderBy("ingestion_date")


def get_snapshot_dates(snapshots_df: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates in ascending order. There is at most one per calendar day."""
    return sorted(
        row[0] for row in snapshots_df.select("ingestion_date").distinct().collect()
    )


def date_array(dates: Sequence[date]) -> Column:
    """Return the dates as an array literal."""
    return lit(list(dates)).cast("array<date>")


def forward_fill_gaps(history_df: DataFrame) -> DataFrame:
    """Return a row for every run from a product's first observation to its last, forward-filling gaps."""
    run_dates = date_array(get_snapshot_dates(history_df))
    run_index = array_position(run_dates, col("ingestion_date"))
    runs_covered = coalesce(
        lead(run_index).over(product_date_window()) - run_index, lit(1)
    )
    return (
        observations(repartition_by_product(history_df))
        .withColumn(
            "covered",
            F.slice(run_dates, run_index.cast("int"), runs_covered.cast("int")),
        )
        .withColumnRenamed("ingestion_date", "observed_on")
        .withColumn("ingestion_date", explode("covered"))
        .withColumn("carried", col("observed_on") < col("ingestion_date"))
        .select(*SNAPSHOT_KEY, "observed_on", "carried", "category_key", *MEASURES)
    )

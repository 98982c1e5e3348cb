"""Skew-resistant running aggregates, and the row numbers, ranks and medians built on them.

A window function processes each group in a single task. These operators instead range-partition the rows into
similarly sized partitions, run the window within each, and merge in the aggregate of the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from shelfline.operators.joins import join_null_safe
from shelfline.runtime.scratch import checkpoint

SortOrder = Sequence[Column | str]

_RANGE_COLUMN = "_range"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


class RunningAggregate(NamedTuple):
    """An aggregate of `value` and a function that merges two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a minimum over the preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each aggregate, computed over the group's preceding rows and excluding the current row.

    Ties in `order_by` are ordered nondeterministically.
    """
    # Range boundaries are sampled, so checkpoint to ensure that both reads see the same partitioning.
    partitioned = checkpoint(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    num_partitions = partitioned.rdd.getNumPartitions()
    partial_results = _aggregate_within_ranges(partitioned, keys, order_by, aggregates)
    if num_partitions == 1:
        return partial_results.drop(_RANGE_COLUMN)

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    subtotal_exprs = []
    prefix_exprs = {}
    merge_exprs = {}
    for name, (value, aggregate, merge) in aggregates.items():
        prefix_column = f"_carried_{name}"
        subtotal_exprs.append(aggregate(value).alias(prefix_column))
        prefix_exprs[prefix_column] = aggregate(col(prefix_column)).over(
            preceding_window
        )
        merge_exprs[name] = merge(col(prefix_column), col(name))

    prefix_aggregates = (
        partitioned.groupBy(*keys, _RANGE_COLUMN)
        .agg(*subtotal_exprs)
        .withColumns(prefix_exprs)
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition remains.
    # The limit drops no rows. It gives Spark a size estimate to compare with its auto-broadcast threshold.
    prefix_aggregates = prefix_aggregates.dropna(
        how="all", subset=list(prefix_exprs)
    ).limit(num_partitions)
    return (
        join_null_safe(
            partial_results, prefix_aggregates, [*keys, _RANGE_COLUMN], "left"
        )
        .withColumns(merge_exprs)
        .drop(_RANGE_COLUMN, *prefix_exprs)
    )


def _aggregate_within_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys, _RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    null_value = lit(None)
    return rows.withColumns(
        {
            name: merge(null_value, aggregate(value).over(window))
            for name, (value, aggregate, merge) in aggregates.items()
        }
    )


def with_row_number(
    rows: DataFrame, order_by: SortOrder, output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers across all rows. They are deterministic only if `order_by` has no ties."""
    numbered = with_running_aggregates(
        rows, [], order_by, **{output_column: running_sum(lit(1))}
    )
    return numbered.withColumn(output_column, col(output_column) + start)


def value_counts(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    descending: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Count the `occurrences` of each value per group. `rows_before` counts the group's rows that sort before it.

    If `weight` is given, that column is summed instead of counting rows.
    """
    counts = rows.groupBy(*keys, column).agg(
        (F.sum(weight) if weight else count("*")).alias("occurrences")
    )
    sort_order = desc(column) if descending else asc(column)
    return with_running_aggregates(
        counts, keys, [sort_order], rows_before=running_sum(col("occurrences"))
    )


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the exact `median` of each group's non-null values, and their count as `group_size`.

    Avoids Spark's built-in `median`, which holds every distinct value of a group in a single task's memory.
    """
    counts = value_counts(rows.filter(col(column).isNotNull()), keys, column)
    group_sizes = counts.groupBy(*keys).agg(F.sum("occurrences").alias("group_size"))
    start_offset = col("rows_before")
    end_offset = col("rows_before") + col("occurrences")
    middle_values = join_null_safe(counts, group_sizes, keys).filter(
        col("group_size").between(2 * start_offset, 2 * end_offset)
    )
    return middle_values.groupBy(*keys, "group_size").agg(avg(column).alias("median"))

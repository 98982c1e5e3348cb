"""Top-N, deduplication, filter and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the column named by `rank`.

    Spark runs a filtered `row_number` as a partial group limit before the shuffle, so each input
    partition shuffles at most `limit` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`. Null keys form their own group."""
    return top_n_per_group(df, keys, order_by, 1, rank="_position").drop("_position")


def latest_per_group(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Return each group's row with the largest `by`, which must be non-null. Tied rows must be exact duplicates.

    Applying `max_by` per column allows a hash aggregation, which needs no sort and lets Spark prune
    unused columns.
    """
    agg_exprs = (
        expr(f"max_by({name}, {by}) AS {name}")
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def optimization_barrier(value: Column) -> Column:
    """Prevent the optimizer from inlining `value`. Use the result as a top-level column of a projection.

    Spark inlines a projection's expressions into the filters and lambdas that use them, which repeats an
    expensive parse for every reference to its result. It does not inline across a generator.
    """
    return explode(array(value))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so that parsed columns in `condition` are evaluated only once."""
    return (
        df.withColumn("_keep", optimization_barrier(condition))
        .filter("_keep")
        .drop("_keep")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)

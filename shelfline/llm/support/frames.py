"""Helpers to materialise, join and replicate DataFrames that tolerate executor loss and key skew."""

import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, translate

from shelfline.operators.joins import join_null_safe, broadcast_if_small
from shelfline.runtime.scratch import new_scratch_path
from shelfline.sources.staging import staged
from shelfline.sources.tables import overwrite_parquet

MaterialiseFn = Callable[[DataFrame], DataFrame]

COPIES_PER_CHUNK = 1024

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialise `df` as a new Parquet table in the shared checkpoint directory, for results that are read later."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return overwrite_parquet(df, new_scratch_path(df.sparkSession, "corpus"))


@contextmanager
def temporary_tables() -> Iterator[MaterialiseFn]:
    """Yield a function that materialises DataFrames like `stored`. Its tables are deleted when the context exits."""
    with ExitStack() as stack:

        def materialise(df: DataFrame) -> DataFrame:
            with _shuffle_cleanup_enabled(df.sparkSession):
                return stack.enter_context(staged(df))

        yield materialise


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join to a narrow, materialised lookup table, which is counted and broadcast if small enough."""
    return join_null_safe(df, broadcast_if_small(lookup_df), keys, how)


def anti_join(
    df: DataFrame, excluded_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return the rows whose `keys` are not in the materialised `excluded_df`. Safe for any column names in `df`."""
    wrapped_df = df.select(
        struct("*").alias("whole_row"),
        *(column.alias(name) for name, column in keys.items())
    )
    return join_lookup_table(wrapped_df, excluded_df, list(keys), "left_anti").select(
        "whole_row.*"
    )


def replicate_rows(
    df: DataFrame,
    count_col: str,
    index_col: str,
    at_most: float = float("inf"),
    prepare: Callable[[DataFrame], DataFrame] = lambda chunks: chunks,
) -> DataFrame:
    """Replicate each row `count_col` times, replacing that column with the zero-based copy index `index_col`.

    To avoid skew, rows with very high counts are first split into chunks and repartitioned, unless `at_most` rules
    such counts out. This scans the input twice, so materialise it first if it is expensive to compute. `prepare`
    applies work common to all copies once per chunk, and must preserve both `count_col` and `index_col`.
    """
    last_index = col(count_col).cast("bigint") - 1
    single_chunk_df = df.filter(col(count_col).between(1, COPIES_PER_CHUNK)).withColumn(
        index_col, lit(0).cast("bigint")
    )
    chunks = single_chunk_df
    if at_most > COPIES_PER_CHUNK:
        chunk_starts = explode(sequence(lit(0), last_index, lit(COPIES_PER_CHUNK)))
        multi_chunk_df = df.filter(col(count_col) > COPIES_PER_CHUNK).withColumn(
            index_col, chunk_starts
        )
        chunks = single_chunk_df.unionByName(
            multi_chunk_df.repartition(count_col, index_col)
        )
    copy_indices = sequence(
        col(index_col), least(col(index_col) + COPIES_PER_CHUNK - 1, last_index)
    )
    return prepare(chunks).withColumn(index_col, explode(copy_indices)).drop(count_col)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` (as bigint) and `text`, to avoid name collisions with other columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )

"""Holding an intermediate result that several of a job's actions read."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from shelfline.runtime.scratch import new_scratch_path
from shelfline.sources.filesystem import resolve_hadoop_path
from shelfline.sources.tables import overwrite_parquet


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """The rows as a Parquet table in a new shared folder, which is removed when the block ends.

    Each reader gets only the columns that it needs, and the loss of an executor costs no recomputation.
    """
    own_folder = new_scratch_path(rows.sparkSession, "staged")
    file_system, location = resolve_hadoop_path(rows.sparkSession, own_folder)
    try:
        yield overwrite_parquet(rows, own_folder)
    finally:
        file_system.delete(location, True)

"""Write and copy deliveries as individual named files, which Spark's writers cannot produce.

Executors write through Arrow's file systems, so a folder must be a mounted path or a URI that Arrow
supports (hdfs, s3, gs, abfs). A file is moved to its final name only once it is complete, so a task can
safely fail or run twice.
"""

import shutil
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename, split
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from shelfline.sources.filesystem import qualify_path

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    uri = qualify_path(spark, folder)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def _open_atomic_output(
    file_system: fs.FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    file_system.create_dir(folder)
    # Spark's readers skip names that start with a dot.
    temp_path = f"{folder}/.{uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def write_delivery_files(
    deliveries: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write each row's `csv_text` to the folder, or its `subfolder`, as the UTF-8 file `listings_<file_id>.csv`."""
    file_system, target_root = _resolve_filesystem(deliveries.sparkSession, folder)
    file_system.create_dir(target_root)

    def write_partition(rows: Iterator[tuple[str, int, str]]) -> None:
        for output_dir, file_id, csv_text in rows:
            with _open_atomic_output(
                file_system, output_dir, f"listings_{file_id}.csv"
            ) as stream:
                stream.write(csv_text.encode())

    output_dir_col = (
        lit(target_root)
        if subfolder is None
        else concat_ws("/", lit(target_root), subfolder)
    )
    deliveries.select(output_dir_col, "file_id", "csv_text").foreachPartition(
        write_partition
    )


def copy_deliveries(files: DataFrame, source_folder: str, target_folder: str) -> None:
    """Copy each `file_path` byte for byte to its `subfolder` of the target, preserving its source-relative path."""
    source_uri = qualify_path(files.sparkSession, source_folder)
    source_fs, source_root = _resolve_filesystem(files.sparkSession, source_folder)
    target_fs, target_root = _resolve_filesystem(files.sparkSession, target_folder)
    scheme = source_uri.removesuffix(source_root)

    def copy_partition(rows: Iterator[tuple[str, str]]) -> None:
        for path, subfolder in rows:
            relative_path = (
                path.removeprefix(f"{source_uri}/")
                if path.startswith(f"{source_uri}/")
                else basename(path)
            )
            folder, name = split(f"{target_root}/{subfolder}/{relative_path}")
            with (
                source_fs.open_input_stream(
                    path.removeprefix(scheme), compression=None
                ) as input_stream,
                _open_atomic_output(target_fs, folder, name) as output_stream,
            ):
                shutil.copyfileobj(input_stream, output_stream)

    files.select("file_path", "subfolder").foreachPartition(copy_partition)

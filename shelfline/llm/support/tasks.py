"""Helpers for running vectorised NumPy and Arrow functions in Spark tasks, on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

import shelfline
from shelfline.llm.support.arrays import (
    lengths_to_offsets,
    is_run_start,
    run_starts_to_offsets,
)
from shelfline.runtime.scratch import new_scratch_path
from shelfline.sources.filesystem import resolve_hadoop_path, qualify_path

# Return type of a batch function: equal-length arrays keyed by column name.
Columns = Mapping[str, np.ndarray | pa.Array | list]

SLICE_BYTES = 2 * 2**20
ROW_INDEX_COLUMN = "input row"

# Spark's default 64 MB batch is buffered several times across the JVM and Python, though tasks need only a slice.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

_shipped_contexts = WeakSet()
_shipping_lock = Lock()


def map_texts(
    df: DataFrame,
    func: Callable[..., Columns],
    ddl: str,
    also: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
    keep_nulls: bool = False,
) -> DataFrame:
    """Apply `func` to `text` and the `also` columns, replacing them with the output columns declared in `ddl`.

    `func` receives about `slice_bytes` of complete texts per call. Null text is passed as empty unless `keep_nulls`
    is set, and invalid UTF-8 in a string column is replaced with U+FFFD. `func` must return either one row per text,
    or each output row's input index under `ROW_INDEX_COLUMN`. Other columns are passed through, unless an output
    column has the same name.
    """
    output_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(output_schema)
    input_cols = ["text", *also]
    if df.schema["text"].dataType != BinaryType():
        df = df.withColumn("text", make_valid_utf8(col("text").cast("string")))
    df = df.drop(*(name for name in output_schema.names if name not in input_cols))
    result_cols = [
        name for name in df.columns if name not in input_cols
    ] + output_schema.names
    # Arrow UDFs do not accept duplicate column names or names containing a dot.
    df = df.toDF(
        *(
            name if name in input_cols else f"carried_{i}"
            for i, name in enumerate(df.columns)
        )
    )
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch, slice_bytes):
                texts = (
                    batch_slice["text"]
                    if keep_nulls
                    else batch_slice["text"].fill_null("")
                )
                result = func(texts, *(batch_slice[name] for name in also))
                passthrough = batch_slice.drop_columns(input_cols)
                columns = [
                    (
                        column.take(result[ROW_INDEX_COLUMN])
                        if ROW_INDEX_COLUMN in result
                        else column
                    )
                    for column in passthrough.columns
                ]
                yield pa.record_batch(
                    columns + _to_arrow_arrays(result, arrow_schema),
                    names=passthrough.schema.names + output_schema.names,
                )
        pa.default_memory_pool().release_unused()

    return map_batches(
        df, process_batches, StructType(passthrough_fields + output_schema.fields)
    ).toDF(*result_cols)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call `mapInArrow` after preparing the session to run this library's functions on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each group and return the columns declared in `ddl`. The caller must bound the group size."""
    _prepare_session(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _to_arrow_arrays(func(pa.concat_batches(group.to_batches())), schema),
            schema=schema,
        )

    return df.groupBy(*keys).applyInArrow(process_group, ddl)


def _to_arrow_arrays(columns: Columns, schema: pa.Schema) -> list[pa.Array]:
    ordered_columns = [columns[name] for name in schema.names]
    return [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(ordered_columns, schema.types)
    ]


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    byte_offsets = lengths_to_offsets(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    )[:-1]
    slice_offsets = run_starts_to_offsets(is_run_start(byte_offsets // slice_bytes))
    return (batch[start:end] for start, end in zip(slice_offsets, slice_offsets[1:]))


def _prepare_session(spark: SparkSession) -> None:
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to executors via shared storage, once per SparkContext, unless it was loaded from an archive."""
    package_dir = Path(shelfline.__file__).parent
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        path = qualify_path(spark, f"{new_scratch_path(spark, 'shelfline')}.zip")
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        stream = file_system.create(hadoop_path)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)

"""Read numbered records from multiline CSV files of any size.

Spark's CSV source reads a multiline file in a single task, applies one column order to all files and provides no
record numbers. This module reads files as lines, in the blocks (input splits) that Spark creates, and assembles each
block's lines into records locally. Any block after the first in a file may start inside a quoted field, so a narrow
pass first summarizes each block for both starting states. Only records that span block boundaries are shuffled.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    lag,
    lit,
    make_valid_utf8,
    nullifzero,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from shelfline.operators.joins import join_null_safe, broadcast_if_small
from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.runtime.scratch import checkpoint
from shelfline.sources.csv_syntax import ends_inside_quotes, with_positions

# Pickle the task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A larger multiline record is assumed to have an unclosed quote. It is truncated to its first line, which
# `has_broken_quoting` flags, so the file is reported without collecting the rest of it in one task.
MAX_RECORD_BYTES = 64 * 2**20

_BLOCK_KEY = ["file_path", "block", "block_bytes"]
_BLOCK_SUMMARY_SCHEMA = (
    "file_path string, block bigint, block_bytes bigint, "
    "open_from_outside boolean, records_from_outside bigint, open_from_inside boolean, records_from_inside bigint"
)
_CHUNK_SCHEMA = "file_path string, block bigint, first_no bigint, is_piece boolean, header string, records array<string>"
_SPLIT_MISMATCH_MESSAGE = "A file was split differently on its second reading. Set spark.sql.files.minPartitionNum."


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_path` and sorted index (`file_no`) of each file `read_records` reads, including empty ones."""
    files = list(enumerate(sorted(spark.read.text(path).inputFiles())))
    return create_small_dataframe(spark, files, "file_no bigint, uri string").select(
        "file_no", _decode_file_path(col("uri"))
    )


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return each unparsed `record` with its `file_path`, `record_no` and the header `positions` of `columns`.

    Data records are numbered from 1. Every non-empty file also has one header row with a null `record_no`.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_block_length").alias("block_bytes"),
        expr("_metadata.file_block_length < _metadata.file_size").alias("is_split"),
        col("value").alias("line"),
    )
    if lines_df.filter("is_split").isEmpty():
        initial_state = {"starts_inside": lit(False), "records_before": lit(0)}
        chunks_df = _assemble_records(
            lines_df.withColumns(initial_state), max_record_bytes
        )
    else:
        chunks_df = _assemble_across_blocks(lines_df, max_record_bytes)
    return (
        with_positions(chunks_df, col("header"), columns)
        .withColumn("file_path", _decode_file_path(col("file_path")))
        .select(
            "file_path",
            "positions",
            "first_no",
            posexplode_outer("records").alias("index", "record"),
        )
        .select(
            "file_path",
            "positions",
            nullifzero(col("first_no") + col("index")).alias("record_no"),
            "record",
        )
    )


def _decode_file_path(uri: Column) -> Column:
    """Decode a file URI. Spark percent-encodes paths but leaves plus signs unescaped."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"\A(\w+):///", "$1:/").alias("file_path")


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    line = col("line")
    return lines_df.withColumns(
        {
            "open_from_outside": ends_inside_quotes(line),
            "open_from_inside": ends_inside_quotes(line, starts_inside=True),
            "is_blank": line.isin("", "\r"),
        }
    )


def _resolve_block_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's quote state (`starts_inside`, `ends_inside`) and in-file offset (`records_before`)."""
    summaries_df = (
        _with_quote_states(lines_df)
        .drop("line")
        .mapInArrow(_summarise_blocks, _BLOCK_SUMMARY_SCHEMA)
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    # A block either resets the quote state (its end state is independent of its start), preserves it or toggles it.
    reset_count = count_if(col("open_from_outside") == col("open_from_inside")).over(
        file_window
    )
    toggle_count = count_if("open_from_outside").over(
        Window.partitionBy("file_path", "resets").orderBy("block")
    )
    record_count = expr("if(starts_inside, records_from_inside, records_from_outside)")
    return (
        summaries_df.withColumn("resets", reset_count)
        .withColumn("ends_inside", toggle_count % 2 == 1)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .select(*_BLOCK_KEY, "starts_inside", "ends_inside", "records_before")
    )


def _assemble_records(
    lines_with_state_df: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Assemble lines into chunks of consecutive `records` starting at `first_no`. `is_piece` marks a fragment."""
    fallback_state = when(
        col("is_split"), raise_error(_SPLIT_MISMATCH_MESSAGE)
    ).otherwise(False)
    lines_df = lines_with_state_df.withColumn(
        "starts_inside", coalesce("starts_inside", fallback_state)
    ).fillna(0, "records_before")
    lines_df = _with_quote_states(lines_df).withColumn("line", make_valid_utf8("line"))
    return lines_df.mapInArrow(
        partial(_assemble_blocks, max_record_bytes), _CHUNK_SCHEMA
    )


def _assemble_across_blocks(lines_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Resolve block states, then run `_assemble_records`. Headers and records that span blocks are assembled first."""
    blocks_df = checkpoint(_resolve_block_states(lines_df.filter("is_split")))
    boundary_blocks_df = broadcast_if_small(
        blocks_df.filter("starts_inside OR ends_inside OR records_before = 0")
    )
    merged_df = checkpoint(
        _merge_record_fragments(
            _assemble_records(
                lines_df.join(boundary_blocks_df, _BLOCK_KEY), max_record_bytes
            ),
            max_record_bytes,
        )
    )
    headers_df = merged_df.filter("first_no = 0").select(
        "file_path", get("records", 0).alias("file_header")
    )
    return (
        _assemble_records(
            lines_df.join(broadcast_if_small(blocks_df), _BLOCK_KEY, "left"),
            max_record_bytes,
        )
        .filter("NOT is_piece")
        .unionByName(merged_df.filter("is_piece"), allowMissingColumns=True)
        .join(broadcast_if_small(headers_df), "file_path", "left")
        .withColumn("header", coalesce("header", "file_header"))
    )


def _merge_record_fragments(chunks_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return one chunk per header and per record reassembled from fragments."""
    record_key = ["file_path", "first_no", "is_piece"]
    fragments_df = chunks_df.filter("is_piece OR first_no = 0").select(
        *record_key, "block", get("records", 0).alias("text")
    )
    fragments_df = checkpoint(fragments_df.filter("text IS NOT NULL"))
    is_within_limit = F.sum(octet_length("text") + 1) - 1 <= max_record_bytes
    record_stats_df = fragments_df.groupBy(*record_key).agg(
        is_within_limit.alias("fits"), F.min("block").alias("first_block")
    )
    fragment_text = expr(
        r"CASE WHEN fits THEN text WHEN block = first_block THEN substring_index(text, '\n', 1) END"
    )
    sorted_fragments = sort_array(
        collect_list(struct("block", fragment_text.alias("text")))
    ).getField("text")
    merged_text = array_join(sorted_fragments, "\n")
    record_text = when(
        col("is_piece"), regexp_replace(merged_text, r"\r\z", "")
    ).otherwise(merged_text)
    return (
        join_null_safe(fragments_df, record_stats_df, record_key)
        .groupBy(*record_key)
        .agg(array(record_text).alias("records"))
    )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group batches by block. Relies on a task reading its blocks sequentially and each block's lines in order."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file_path", "block")
            )
        )
        return (
            batch[start:end]
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
            )
        )

    return groupby(
        chain.from_iterable(map(split_batch, batches)),
        lambda batch: tuple(batch[c][0].as_py() for c in _BLOCK_KEY),
    )


def _scan_quote_states(
    lines: pa.RecordBatch, in_quotes: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return masks of the lines that start and continue a record, and whether the last line ends inside quotes."""
    open_from_outside = np.append(in_quotes, lines["open_from_outside"])
    is_reset = open_from_outside == np.append(in_quotes, lines["open_from_inside"])
    toggle_counts = np.cumsum(open_from_outside)
    states = (
        toggle_counts
        - np.maximum.accumulate(
            np.where(is_reset, toggle_counts - open_from_outside, 0)
        )
    ) % 2 == 1
    return ~states[:-1] & ~np.asarray(lines["is_blank"]), states[:-1], bool(states[-1])


def _summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_key, block_batches in _group_by_block(batches):
        summary = dict(
            open_from_outside=False,
            records_from_outside=0,
            open_from_inside=True,
            records_from_inside=0,
        )
        for batch in block_batches:
            for start_state in ("outside", "inside"):
                is_record_start, _, summary[f"open_from_{start_state}"] = (
                    _scan_quote_states(batch, summary[f"open_from_{start_state}"])
                )
                summary[f"records_from_{start_state}"] += int(is_record_start.sum())
        yield pa.RecordBatch.from_pylist([dict(zip(_BLOCK_KEY, block_key)) | summary])


def _assemble_blocks(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (file_path, block, _), block_batches in _group_by_block(batches):
        header = pa.nulls(1, pa.string())
        for first_no, is_fragment, records in _iter_block_chunks(
            block_batches, max_record_bytes
        ):
            if not is_fragment:
                records = pc.if_else(
                    pc.ends_with(records, "\r"),
                    pc.utf8_slice_codeunits(records, 0, -1),
                    records,
                )
                header = records[:1] if first_no == 0 and len(records) else header
            chunk = {
                "file_path": [file_path],
                "block": [block],
                "first_no": [first_no],
                "is_piece": [is_fragment],
            }
            records_list = pa.ListArray.from_arrays([0, len(records)], records)
            yield pa.record_batch(chunk | {"header": header, "records": records_list})


def _iter_block_chunks(
    block_batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[tuple[int, bool, pa.Array]]:
    first_batch = next(block_batches)
    in_quotes, next_record_no, is_split = (
        first_batch[name][0].as_py()
        for name in ("starts_inside", "records_before", "is_split")
    )
    started_in_earlier_block, buffer = in_quotes, []

    def flush_buffer(is_fragment: bool) -> tuple[int, bool, pa.Array]:
        text = "\n".join(buffer)
        is_oversized = not is_fragment and len(text.encode()) > max_record_bytes
        return (
            next_record_no - 1,
            is_fragment,
            pa.array([text.partition("\n")[0] if is_oversized else text]),
        )

    for batch in chain([first_batch], block_batches):
        is_record_start, is_continuation, in_quotes = _scan_quote_states(
            batch, in_quotes
        )
        line_mask = is_record_start | is_continuation
        offsets = np.union1d(
            [0, line_mask.sum()], np.flatnonzero(is_record_start[line_mask])
        ).astype(np.int32)
        records = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, batch["line"].filter(line_mask).cast(pa.string())
            ),
            "\n",
        )
        if is_continuation[0]:
            if sum(map(len, buffer)) <= max_record_bytes:
                buffer.append(records[0].as_py())
            records = records[1:]
            if in_quotes and not len(records):
                continue
            yield flush_buffer(started_in_earlier_block)
        num_complete = len(records) - in_quotes
        yield next_record_no, False, records[:num_complete]
        next_record_no, started_in_earlier_block, buffer = (
            next_record_no + len(records),
            False,
            records[num_complete:].to_pylist(),
        )
    if in_quotes:
        yield flush_buffer(is_split)

"""Tests for reading CSV deliveries. All files, including the corrupt ones, are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import col, expr

from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.schema import LISTING_COLUMNS
from shelfline.sources.csv_records import read_records
from shelfline.sources.deliveries import (
    extract_file_id,
    parse_raw_listings,
    read_deliveries,
    split_records,
)
from shelfline.sources.delivery_files import write_delivery_files
from shelfline.sources.tables import DataFolder
from tests.awkward_data import EDGE_CASE_NAMES
from tests.support import assert_matches_sql_definition, rows_of


def split_size_settings(size: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.files.openCostInBytes": "1",
    }


@pytest.fixture(params=["whole", "in blocks"])
def read(request, spark, configure):
    """Return a reader for whole-file or split mode. Splits are small enough that many records cross a boundary."""
    if request.param == "in blocks":
        configure(split_size_settings(1500))
    return lambda folder: read_deliveries(spark, str(folder)).orderBy(
        "file_name", "record_no"
    )


def test_csv_writer_output_round_trips(read, tmp_path):
    rng = random.Random(3)

    def random_field() -> str:
        noise = "".join(
            rng.choices(['"', ",", "\n", "\r\n", "\\", " ", "é"], k=rng.randint(0, 6))
        )
        return rng.choice([rng.choice(EDGE_CASE_NAMES[:-1]), noise + "x", "x" + noise])

    records = [tuple(random_field() for _ in LISTING_COLUMNS) for _ in range(200)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([LISTING_COLUMNS, *records])
    (tmp_path / "feed.csv").write_bytes(buffer.getvalue().encode())

    expected = [
        (record_no, *record) for record_no, record in enumerate(records, start=1)
    ]
    assert rows_of(read(tmp_path), "record_no", *LISTING_COLUMNS) == expected


def test_maps_columns_by_each_files_header(read, tmp_path):
    (tmp_path / "a 1+%.csv").write_bytes(
        '\ufeff"rating",note,product_id,rating\r\n\r\n4,x,A,9,surplus\n5\r\n'.encode()
    )
    (tmp_path / "b.csv").write_bytes(b'\nproduct_id, rating\n"NA",1\n \n B ,2')
    (tmp_path / "c.csv").write_bytes(b"product_id,rating\n")
    (tmp_path / "d.csv").write_bytes(b"")
    assert rows_of(
        read(tmp_path), "file_name", "record_no", "product_id", "rating"
    ) == [
        ("a 1+%.csv", 1, "A", "4"),
        ("a 1+%.csv", 2, None, "5"),
        ("b.csv", 1, None, None),
        ("b.csv", 2, None, None),
        ("b.csv", 3, " B ", None),
    ]


def test_both_read_modes_match_sql_definition(read, spark, awkward_dir, tmp_path):
    write_delivery_files(DataFolder(spark, awkward_dir).deliveries, str(tmp_path))
    records_df = read(tmp_path).select("file_id", "record_no", *LISTING_COLUMNS)
    assert_matches_sql_definition(records_df, "csv_ingest", awkward_dir)


def test_unescaped_quote_does_not_corrupt_other_records(read, tmp_path):
    text = 'product_name,product_id\n12" pan,A\nTV 32",B\n"lid, 8""",C\nrod,32"\n"6" pot,E\nlast,F\n'
    (tmp_path / "feed.csv").write_text(text)
    (tmp_path / "feed.csv.gz").write_bytes(gzip.compress(text.encode()))
    expected = [
        ('12" pan', "A"),
        ('TV 32"', "B"),
        ('lid, 8"', "C"),
        ("rod", '32"'),
        ("6", "E"),
        ("last", "F"),
    ]
    assert (
        rows_of(
            read(tmp_path).filter("NOT broken_quoting"), "product_name", "product_id"
        )
        == expected * 2
    )


def test_parsing_is_consistent_across_read_modes(spark, configure, tmp_path):
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", "é b"]
    header = '\n"a\nnote",product_name,product_id\r\n'
    texts = [
        header + "".join(rng.choices(tokens, k=rng.randint(0, 400))) for _ in range(8)
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"feed_{file_id}.csv").write_bytes(text.encode())
        (tmp_path / f"feed_{file_id}.csv.gz").write_bytes(gzip.compress(text.encode()))

    def collect_records(listings_df):
        value_cols = (
            expr(f"if(broken_quoting, NULL, {name})")
            for name in ("product_id", "product_name")
        )
        return sorted(
            rows_of(
                listings_df.select(
                    "file_id", "record_no", "broken_quoting", *value_cols
                )
            ),
            key=repr,
        )

    csv_text_df = create_small_dataframe(
        spark, list(enumerate(texts)), "file_id int, csv_text string"
    )
    column_records = collect_records(parse_raw_listings(split_records(csv_text_df)))
    stdlib_records = [
        [row for row in csv.reader(io.StringIO(text, newline="")) if row][1:]
        for text in texts
    ]
    assert len(column_records) == sum(map(len, stdlib_records))
    configure(
        split_size_settings(90) | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    )
    assert collect_records(read_deliveries(spark, str(tmp_path))) == sorted(
        column_records * 2, key=repr
    )


def test_header_can_span_multiple_splits(spark, configure, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "\n" * 25 + '"a\nlong\nnote\non\nmany\nmany\nlines",product_id\nx,A\ny,B'
    )
    configure(split_size_settings(10))
    assert sorted(
        rows_of(read_deliveries(spark, str(tmp_path)), "record_no", "product_id")
    ) == [(1, "A"), (2, "B")]


def test_same_file_name_in_different_folders_is_read_separately(spark, tmp_path):
    for day, text in (
        ("a", b"product_id,rating\nA,1\n"),
        ("b", b"rating,product_id\n2,B\n"),
    ):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}/feed.csv.gz").write_bytes(gzip.compress(text))
    actual = rows_of(
        read_deliveries(spark, str(tmp_path)), "record_no", "product_id", "rating"
    )
    assert sorted(actual) == [(1, "A", "1"), (1, "B", "2")]


@pytest.mark.usefixtures("read")
def test_unclosed_quote_in_large_file_is_flagged_without_affecting_other_files(
    spark, tmp_path
):
    (tmp_path / "bad.csv").write_text('product_id\nA\n"never closed\n' + "B\n" * 3000)
    (tmp_path / "good.csv").write_text("product_id\nC\n")
    parsed_df = parse_raw_listings(
        read_records(spark, str(tmp_path), LISTING_COLUMNS, max_record_bytes=100)
    )
    assert dict(rows_of(parsed_df, "product_id", "broken_quoting")) == {
        "A": False,
        "C": False,
        "never closed": True,
    }


def test_large_field_is_not_truncated(spark, tmp_path):
    name = 'say "hi",\n' * 200_000
    with (tmp_path / "feed.csv").open("w", newline="") as file:
        csv.writer(file).writerows([["product_name", "product_id"], [name, "A"]])
    assert rows_of(
        read_deliveries(spark, str(tmp_path)), "product_id", "product_name"
    ) == [("A", name)]


def test_reads_compressed_and_uncompressed_files_together(spark, tmp_path):
    (tmp_path / "feed_1.csv").write_text("product_id\nA\n")
    (tmp_path / "feed_2.csv.gz").write_bytes(gzip.compress(b'product_id\n"B\nC"\n'))
    assert sorted(
        rows_of(read_deliveries(spark, str(tmp_path)), "file_id", "product_id")
    ) == [(1, "A"), (2, "B\nC")]


def test_file_id_requires_exactly_one_number_in_file_name(spark):
    expected = {
        "listings_0042.csv": 42,
        "feed-7.csv": 7,
        "feed_-7.csv": -7,
        "feed.csv": None,
        "2024-01.csv": None,
    }
    names_df = create_small_dataframe(
        spark, [(name,) for name in expected], "name string"
    )
    assert (
        dict(rows_of(names_df.select("name", extract_file_id(col("name"))))) == expected
    )


def test_write_delivery_files_preserves_bytes_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    deliveries = DataFolder(spark, awkward_dir).deliveries
    for _ in range(2):
        write_delivery_files(deliveries, f"file://{tmp_path}")
    expected = {
        f"listings_{row.file_id}.csv": row.csv_text.encode()
        for row in deliveries.collect()
    }
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == expected

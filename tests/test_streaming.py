"""Test that streaming jobs produce the same tables regardless of arrival order, batching and failures."""

import os
import random
import time
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfline import schema
from shelfline.listings.parsing import parse_listings
from shelfline.listings.rules import rejected, add_reject_reason
from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.sources.tables import DataFolder
from shelfline.streaming.best_listing import BestListing
from shelfline.streaming.category_activity import CategoryActivity
from shelfline.streaming.current_segments import CurrentSegments
from shelfline.streaming.deal_alerts import DealAlerts
from shelfline.streaming.file_ingest import FileIngest
from shelfline.streaming.price_changes import PriceChanges
from shelfline.streaming.quality_monitor import QualityMonitor
from shelfline.streaming.tables import (
    ProductTable,
    UpsertTable,
    aggregate_by_key,
    keep_latest,
)
from tests.awkward_data import generate_edge_case_tables, write_table
from tests.support import VALID_LISTING, assert_same_rows, rows_of

JOBS = {
    "stream_best_listing": BestListing,
    "stream_category_activity": CategoryActivity,
    "stream_current_segments": CurrentSegments,
    "stream_deal_alerts": DealAlerts,
    "stream_file_ingest": FileIngest,
    "stream_price_changes": PriceChanges,
    "stream_quality_monitor": QualityMonitor,
}


def make_job_fail_before_commit(job_cls):
    """Return a job subclass that fails after writing a micro-batch but before Spark commits it to the checkpoint."""

    class FailingJob(job_cls):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            raise OSError("killed for the test")

    return FailingJob


def run_incrementally_with_failure(spark, job_cls, tmp_path):
    """Run a job on the edge-case rows, randomly ordered and split into three files, failing once on the second.

    The last file's modification time is backdated 30 days to simulate a move or copy that preserves timestamps.
    """
    tables = generate_edge_case_tables()
    data = DataFolder(spark, f"{tmp_path}/data")
    output_dir = f"{tmp_path}/out"
    rows = random.Random(2).sample(tables[job_cls.source], len(tables[job_cls.source]))
    write_table(data.folder, schema.FACT, tables[schema.FACT])
    for part in range(3):
        write_table(data.folder, job_cls.source, rows[part::3], f"part-{part}.parquet")
        if part == 2:
            backdated_mtime = time.time() - 30 * 86_400
            os.utime(
                f"{data.path(job_cls.source)}/part-2.parquet",
                (backdated_mtime, backdated_mtime),
            )
        if part == 1:
            with pytest.raises(StreamingQueryException, match="killed for the test"):
                make_job_fail_before_commit(job_cls).run_over(data, output_dir)
        job_cls.run_over(data, output_dir)
    assert not spark.streams.active
    return job_cls.for_folder(data, output_dir), data


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Return a function that runs a job incrementally and caches the result for all tests in this module."""
    cached_runs = {}

    def get_or_run(job_cls):
        if job_cls not in cached_runs:
            cached_runs[job_cls] = run_incrementally_with_failure(
                spark, job_cls, tmp_path_factory.mktemp("stream")
            )
        return cached_runs[job_cls]

    return get_or_run


def test_state_store_uses_rocksdb_changelog_checkpointing(finished):
    job, _ = finished(CategoryActivity)
    assert any(Path(job.output_dir, "_checkpoint/state").rglob("*.changelog"))


def test_rejected_listings_are_quarantined_exactly_once(finished):
    job, data = finished(BestListing)
    expected_df = rejected(add_reject_reason(parse_listings(data.listings)))
    assert_same_rows(
        rows_of(job.quarantine.read(), *expected_df.columns), rows_of(expected_df)
    )


def test_ingested_row_counts_match_ledger(finished):
    job, _ = finished(FileIngest)
    for table, count_column in (
        (job.cleaned, "accepted"),
        (job.quarantine, "rejected"),
    ):
        expected = rows_of(
            job.ledger.read().filter(f"{count_column} > 0"), "digest", count_column
        )
        assert expected
        assert_same_rows(rows_of(table.read().groupBy("digest").count()), expected)


def test_late_listings_insert_update_and_delete_price_changes(spark, tmp_path):
    def ingest_prices(*observations):
        rows = []
        for hour, price in observations:
            overrides = {
                "scraped_at": datetime(2024, 1, 20, hour, tzinfo=timezone.utc),
                "discounted_price": price,
            }
            rows.append((hour, *(VALID_LISTING | overrides).values()))
        write_table(tmp_path, schema.LISTINGS, rows, f"part-{rows[0][0]}.parquet")
        changes_df = PriceChanges.run_over(
            DataFolder(spark, str(tmp_path)), f"{tmp_path}/out"
        )
        return sorted(rows_of(changes_df, "src_order", "old_price", "new_price"))

    assert ingest_prices((2, "100"), (8, "80")) == [(8, 100, 80)]
    assert ingest_prices((4, "90")) == [(4, 100, 90), (8, 90, 80)]
    assert ingest_prices((6, "₹80.00")) == [(4, 100, 90), (6, 90, 80)]


def test_segment_is_removed_when_it_becomes_empty(spark, tmp_path):
    def ingest_snapshot(day, price):
        loaded_at = datetime.now(timezone.utc)
        row = (
            "P1",
            1,
            Decimal(price),
            None,
            None,
            None,
            None,
            date(2024, 1, day),
            loaded_at,
        )
        write_table(tmp_path, schema.HISTORY, [row], f"part-{day}.parquet")
        return rows_of(
            CurrentSegments.run_over(
                DataFolder(spark, str(tmp_path)), f"{tmp_path}/out"
            )
        )

    assert ingest_snapshot(10, 100) == [("Budget (0-500)", 1, None, None, None)]
    assert (
        ingest_snapshot(17, 600)
        == ingest_snapshot(3, 9000)
        == [("Mid-Range (500-2000)", 1, None, None, None)]
    )


def test_running_job_picks_up_new_files(spark, tmp_path):
    write_table(tmp_path, schema.LISTINGS, [], "start.parquet")
    job = QualityMonitor(spark, f"{tmp_path}/out")
    query = job.start(
        DataFolder(spark, str(tmp_path)).stream(schema.LISTINGS),
        interval="100 milliseconds",
    )
    try:
        for i in (1, 2):
            write_table(
                tmp_path, schema.LISTINGS, [(i, *VALID_LISTING.values())], "_unfinished"
            )
            (tmp_path / "raw_listings.parquet/_unfinished").rename(
                tmp_path / f"raw_listings.parquet/{i}.parquet"
            )
            # The first call can return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows_of(job.result(), "listings") == [(i,)]
    finally:
        query.stop()


def test_upsert_table_skips_versions_before_last_compaction(spark, tmp_path):
    ddl = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), ddl, keep_latest("key"), compact_every=3)
    for batch_id, key in enumerate(["a", None, "b", "a", None]):
        table.write(create_small_dataframe(spark, [(key, batch_id)], ddl), batch_id)

    assert_same_rows(rows_of(table.read()), [("a", 3), ("b", 2), (None, 4)])
    assert_same_rows(rows_of(table.read(before=3)), [("a", 0), ("b", 2), (None, 1)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "version=3",
        "version=4",
    }


def test_upsert_table_uses_tiered_compaction(spark, tmp_path):
    ddl = "key string, value int"
    table = UpsertTable(
        spark, str(tmp_path), ddl, aggregate_by_key("sum", "key"), compact_every=2
    )
    batches_per_version = [
        table.write(create_small_dataframe(spark, [("a", 1)], ddl), i).first().value
        for i in range(8)
    ]
    assert batches_per_version == [1, 1, 3, 1, 5, 1, 2, 1]
    assert rows_of(table.read()) == [("a", 8)]


def test_small_batch_lookup_avoids_full_table_scan(spark, tmp_path):
    table = ProductTable(
        spark,
        str(tmp_path),
        "product_id string, price bigint",
        keep_latest("product_id"),
    )
    table.write(
        spark.range(400_000, numPartitions=1).selectExpr(
            "'P' || id AS product_id", "id AS price"
        ),
        0,
    )
    matched_df = table.read_for(
        create_small_dataframe(spark, [("P7",)], "product_id string"), before=1
    )
    assert [(row.product_id, row.price) for row in matched_df.collect()] == [("P7", 7)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_sums_are_correct_after_compaction_replays_and_uncommitted_write(
    spark, tmp_path
):
    ddl = "key string, value int"
    table = UpsertTable(
        spark, str(tmp_path), ddl, aggregate_by_key("sum", "key"), compact_every=2
    )
    create_small_dataframe(spark, [("left by a killed batch", 99)], ddl).write.parquet(
        f"{tmp_path}/version=3"
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.write(create_small_dataframe(spark, [("a", 1)], ddl), batch_id)
        assert rows_of(table.read()) == [("a", batch_id + 1)]

"""Tests for batch job outputs, reruns and failure recovery. Invalid rows are synthetic."""

import csv
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from shelfline import schema
from shelfline.plans import archive, backfill, dimensions, export, refresh
from shelfline.plans.etl import run_catalog_etl
from shelfline.plans.gate import run_delivery_gate
from shelfline.plans.load import load_warehouse
from shelfline.plans.publish import (
    REPORT_SECTIONS,
    render_markdown,
    publish_report,
    refresh_dashboard,
)
from shelfline.plans.storefront import merge_storefront
from shelfline.quality.star import assert_constraints, find_constraint_violations
from shelfline.runtime.scratch import new_scratch_path
from shelfline.schema import LISTING_COLUMNS
from shelfline.sources.csv_tables import read_csv_exports
from shelfline.sources.tables import DataFolder, Warehouse
from shelfline.sources.versions import Versions
from tests.support import (
    VALID_LISTING,
    assert_same_rows,
    categories,
    facts,
    listings,
    products,
    rows_of,
    count_rows_read,
    measure_shuffle_bytes,
)

RUN_DATE = date(2024, 3, 1)


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise SimulatedJobFailure


def write_delivery_csv(path: Path, *row_overrides: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, LISTING_COLUMNS, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(VALID_LISTING | overrides for overrides in row_overrides)


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    for (table, actual_df), expected_df in zip(actual.tables.items(), expected):
        assert_same_rows(
            rows_of(actual_df, *table.columns), rows_of(expected_df, *table.columns)
        )


@pytest.fixture
def standing(spark) -> Warehouse:
    fact = facts(spark, {"category_key": 2}, {})
    bridge = fact.select("product_id", "category_key")
    return Warehouse(
        products(spark, "Old mug", "Pan"),
        categories(spark, "Home|Pans", "Home|Mugs"),
        bridge,
        fact,
    )


class TestCatalogEtl:
    def test_writes_star_schema_quarantine_and_summary(self, spark, tmp_path):
        write_delivery_csv(
            tmp_path / "in/feed_9.csv",
            {"category": "Z|X"},
            {"product_id": "P2", "category": "A|X"},
        )
        write_delivery_csv(
            tmp_path / "in/feed_10.csv",
            {"category": "Later"},
            {"product_id": "P3", "rating": "7"},
        )
        star = run_catalog_etl(spark, f"{tmp_path}/in", f"{tmp_path}/out")

        assert sorted(rows_of(star.categories, "category_key", "category_path")) == [
            (1, "Z|X"),
            (2, "A|X"),
        ]
        assert sorted(rows_of(star.bridge)) == [("P1", 1), ("P2", 2)]
        assert set(rows_of(star.fact, "ingestion_date")) == {(date.today(),)}
        quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine")
        assert rows_of(
            quarantine, "file_id", "record_no", "rating", "reject_reason"
        ) == [(10, 2, "7", "rating_range")]
        assert rows_of(
            spark.read.csv(f"{tmp_path}/out/summary", header=True, inferSchema=True)
        ) == [
            ("raw_listings", 4, 10),
            ("rejected", 1, None),
            ("duplicates", 1, None),
            ("dim_product", 2, 5),
            ("dim_category", 2, 11),
            ("bridge_product_category", 2, 2),
            ("fact_product_snapshot", 2, 8),
        ]

    def test_repeat_leaf_writes_legacy_category_paths(self, spark, tmp_path):
        write_delivery_csv(tmp_path / "in/feed.csv", {"category": "A|B"})
        star = run_catalog_etl(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", repeat_leaf=True
        )
        assert rows_of(
            star.categories, "category_path", "cat_depth", "cat_l2", "cat_l3"
        ) == [("A|B|B", 3, "B", None)]

    def test_rerun_overwrites_all_tables(self, spark, tmp_path):
        for product_id in ("P1", "P2"):
            write_delivery_csv(
                tmp_path / "in/feed.csv",
                {"product_id": product_id, "category": product_id},
            )
            star = run_catalog_etl(
                spark, f"{tmp_path}/in/feed.csv", f"{tmp_path}/out", RUN_DATE
            )
        assert [table.count() for table in star] == [1, 1, 1, 1]
        assert rows_of(
            export.flatten(star), "product_id", "category_path", "bridge_rows"
        ) == [("P2", "P2", 1)]


def test_gate_cleans_valid_files_and_quarantines_invalid_files_unchanged(
    spark, tmp_path
):
    write_delivery_csv(tmp_path / "in/good.csv", {}, {"product_id": None})
    write_delivery_csv(tmp_path / "in/bare.csv")
    write_delivery_csv(
        tmp_path / "in/bad one.csv", {}, {"category": None}, {"rating": "7"}
    )
    (tmp_path / "in/empty.csv").touch()
    results_df = run_delivery_gate(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert sorted(rows_of(results_df, "file_name", "records", "failed_check")) == [
        ("bad one.csv", 3, "rating_range"),
        ("bare.csv", 0, None),
        ("empty.csv", 0, "header"),
        ("good.csv", 2, None),
    ]
    output = tmp_path / "out/version=1"
    assert (
        rows_of(
            spark.read.parquet(f"{output}/cleaned"), "file_name", "discounted_price"
        )
        == [("good.csv", 100)] * 2
    )
    for copy in ("rating_range/bad one.csv", "header/empty.csv"):
        assert (output / "set_aside" / copy).read_bytes() == (
            tmp_path / "in" / Path(copy).name
        ).read_bytes()


def test_corrected_file_is_no_longer_quarantined(spark, tmp_path):
    def run_gate_and_list_quarantined() -> list[str]:
        run_delivery_gate(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        folder = Path(Versions(spark, f"{tmp_path}/out").latest(), "set_aside")
        return [str(path.relative_to(folder)) for path in folder.rglob("*.csv")]

    write_delivery_csv(tmp_path / "in/day=a/feed.csv", {})
    write_delivery_csv(tmp_path / "in/day=b/feed.csv", {"rating": "7"})
    assert run_gate_and_list_quarantined() == ["rating_range/day=b/feed.csv"]
    write_delivery_csv(tmp_path / "in/day=b/feed.csv", {})
    write_delivery_csv(tmp_path / "out/version=2/set_aside/left_by_a_stopped_run.csv")
    assert run_gate_and_list_quarantined() == []


class TestExportAndLoad:
    def test_export_is_compatible_with_python_csv_reader(
        self, spark, awkward_dir, tmp_path
    ):
        warehouse = DataFolder(spark, awkward_dir).warehouse
        export.export_warehouse(warehouse, str(tmp_path))
        names = {}
        for path in list_data_files(tmp_path / "dim_product"):
            with path.open(newline="", encoding="utf-8") as file:
                names |= {
                    row["product_id"]: row["product_name"]
                    for row in csv.DictReader(file)
                }
        assert names == dict(rows_of(warehouse.products, "product_id", "product_name"))

    def test_export_and_load_round_trip(self, spark, standing, tmp_path):
        export.export_warehouse(standing, f"{tmp_path}/csv")
        load_warehouse(
            read_csv_exports(spark, f"{tmp_path}/csv"), f"{tmp_path}/warehouse"
        )
        assert_same_tables(
            refresh.published(spark, f"{tmp_path}/warehouse").warehouse, standing
        )

    def test_load_leaves_no_scratch_files(self, spark, empty_dir, tmp_path):
        scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
        files_before = set(scratch_dir.rglob("*.parquet"))
        load_warehouse(DataFolder(spark, empty_dir).exports(), str(tmp_path))
        assert set(scratch_dir.rglob("*.parquet")) == files_before

    def test_single_file_exports_load_by_column_name(self, spark, tmp_path):
        rows_by_table = {
            schema.PRODUCTS: [
                {"product_id": "P1", "product_name": name}
                for name in ("first", "second")
            ],
            schema.CATEGORIES: [
                {"category_key": "007", "category_path": "A", "cat_depth": "1"}
            ],
            schema.BRIDGE: [{"product_id": "P1", "category_key": "7"}],
            schema.FACT: [
                {
                    "product_id": "P1",
                    "category_key": "7",
                    "rating": "4.125",
                    "ingestion_date": RUN_DATE,
                }
            ],
        }
        for table, rows in rows_by_table.items():
            with (tmp_path / f"{table.name}.csv").open("w", newline="") as file:
                writer = csv.DictWriter(file, table.columns[::-1])
                writer.writeheader()
                writer.writerows(rows)
        load_warehouse(read_csv_exports(spark, str(tmp_path)), f"{tmp_path}/warehouse")
        joined = spark.sql(
            "SELECT * FROM fact_product_snapshot JOIN dim_product USING (product_id)"
        )
        assert rows_of(joined, "product_name", "category_key", "rating") == [
            ("first", 7, 4.13)
        ]

    def test_load_is_idempotent_and_quarantines_rejected_rows(
        self, spark, awkward_dir, tmp_path
    ):
        for _ in range(2):
            outcomes = rows_of(
                load_warehouse(DataFolder(spark, awkward_dir).exports(), str(tmp_path))
            )
        loaded = refresh.published(spark, str(tmp_path))

        assert_constraints(loaded.warehouse.tables)
        for source, table in zip(schema.EXPORTS, schema.STAR_TABLES):
            view = spark.table(table.name)
            assert view.dtypes == [
                (field.name, field.sql_type) for field in source.fields
            ]
            assert (
                view.count()
                == sum(
                    (name, outcome) == (source.name, "loaded")
                    for name, _, outcome in outcomes
                )
                > 0
            )
        quarantine = spark.read.parquet(f"{loaded.folder}/quarantine").drop("line")
        assert_same_rows(
            rows_of(quarantine), [row for row in outcomes if row[2] != "loaded"]
        )


class TestRefresh:
    @pytest.fixture
    def feed(self, spark):
        return listings(
            spark,
            {"category": "Garden"},
            {"product_id": "P3"},
            {"product_id": "P4", "rating": "7"},
        )

    def test_merges_feed_idempotently(self, spark, standing, feed, tmp_path):
        refresh.import_warehouse(standing, str(tmp_path))
        merged = refresh.refresh_warehouse(feed, str(tmp_path), RUN_DATE)

        assert dict(rows_of(merged.products, "product_id", "product_name")) == {
            "P1": "Mug",
            "P2": "Pan",
            "P3": "Mug",
        }
        assert dict(rows_of(merged.categories, "category_key", "cat_leaf")) == {
            1: "Pans",
            2: "Mugs",
            3: "Garden",
        }
        assert sorted(rows_of(merged.bridge)) == [
            ("P1", 2),
            ("P1", 3),
            ("P2", 1),
            ("P3", 2),
        ]
        assert sorted(rows_of(merged.fact, "product_id", "category_key")) == [
            ("P1", 3),
            ("P2", 1),
            ("P3", 2),
        ]
        quarantine = spark.read.parquet(
            f"{refresh.published(spark, str(tmp_path)).folder}/quarantine"
        )
        assert rows_of(quarantine, "product_id", "reject_reason") == [
            ("P4", "rating_range")
        ]
        assert_same_tables(
            refresh.refresh_warehouse(feed, str(tmp_path), RUN_DATE), merged
        )

    def test_failure_keeps_published_tables_and_retry_succeeds(
        self, spark, standing, feed, tmp_path, monkeypatch
    ):
        refresh.import_warehouse(standing, str(tmp_path))
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(refresh, "assert_constraints", stop)
            refresh.refresh_warehouse(feed, str(tmp_path), RUN_DATE)
        assert_same_tables(refresh.published(spark, str(tmp_path)).warehouse, standing)

        refresh.refresh_warehouse(feed, str(tmp_path), RUN_DATE)
        assert [
            table.count() for table in refresh.published(spark, str(tmp_path)).warehouse
        ] == [3, 3, 4, 3]

    def test_daily_deliveries_keep_surrogate_keys_and_resume_on_retry(
        self, spark, standing, tmp_path, monkeypatch
    ):
        days = tmp_path / "days"
        folder = f"{tmp_path}/warehouse"

        def catch_up():
            return [
                day.day
                for day in refresh.apply_daily_deliveries(
                    spark, str(days), folder, missing_markers=["?"]
                )
            ]

        refresh.import_warehouse(standing, folder)
        write_delivery_csv(
            days / "2024-03-02/feed.csv", {"category": "Z", "rating_count": "?"}
        )
        assert catch_up() == [2]
        write_delivery_csv(
            days / "2024-03-01/feed.csv",
            {"product_id": "P3", "category": "A"},
            {"category": "B"},
        )
        real_apply = refresh.apply_deliveries
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(
                refresh,
                "apply_deliveries",
                lambda *args: real_apply(*args) if RUN_DATE in args else stop(),
            )
            catch_up()
        assert (catch_up(), catch_up()) == ([1, 2], [])

        star = refresh.published(spark, folder).warehouse
        keys = dict(rows_of(star.categories, "cat_leaf", "category_key"))
        assert keys == {"Pans": 1, "Mugs": 2, "Z": 3, "B": 4, "A": 5}
        fact_rows = sorted(
            rows_of(star.fact, "product_id", "category_key", "rating_count")
        )
        assert fact_rows == [("P1", 3, 0), ("P2", 1, 600), ("P3", 5, 150)]

    @pytest.mark.usefixtures("as_on_a_cluster")
    def test_small_delivery_does_not_shuffle_existing_products(
        self, spark, standing, tmp_path
    ):
        long_name = "array_join(transform(sequence(1, 8), n -> sha2(concat(id, '-', n), 512)), ' ')"
        extra_df = spark.range(3, 2003).selectExpr(
            "concat('P', id) AS product_id", f"{long_name} AS product_name"
        )
        stored = standing._replace(
            products=standing.products.unionByName(extra_df, allowMissingColumns=True)
        )
        folder = f"{tmp_path}/warehouse"
        name_bytes = 2000 * 8 * 128
        refresh.import_warehouse(stored, folder)
        write_delivery_csv(
            tmp_path / "day/feed.csv", {}, {"product_id": "P3"}, {"product_id": "New"}
        )

        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: refresh.apply_deliveries(
                spark, f"{tmp_path}/day", folder, RUN_DATE
            ),
        )
        assert 0 < shuffle_bytes < name_bytes / 10
        names = dict(
            rows_of(stored.products, "product_id", "product_name")
        ) | dict.fromkeys(["P1", "P3", "New"], "Mug")
        merged = refresh.published(spark, folder).products
        assert_same_rows(
            rows_of(merged, "product_id", "product_name"), list(names.items())
        )

    def test_daily_deliveries_avoid_redundant_table_scans(
        self, spark, standing, tmp_path
    ):
        size, folder = 5000, f"{tmp_path}/warehouse"
        fact = facts(spark, *[{}] * size)
        bridge = fact.select(*schema.BRIDGE.columns)
        refresh.import_warehouse(
            Warehouse(
                products(spark, *["Pan"] * size), standing.categories, bridge, fact
            ),
            folder,
        )
        for day in (1, 2):
            write_delivery_csv(
                tmp_path / f"days/2024-03-0{day}/feed.csv", {"product_id": f"P{day}"}
            )

        rows_read = count_rows_read(
            spark,
            lambda: refresh.apply_daily_deliveries(spark, f"{tmp_path}/days", folder),
        )
        merge_scans = 6
        validation_scans = 4
        dedup_scans = 1
        assert (
            0 < rows_read // size <= 2 * (merge_scans + validation_scans) + dedup_scans
        )

    @pytest.mark.parametrize("paths", [("Home|Mugs",), ("Home|Mugs", "Home|Mugs")])
    def test_daily_deliveries_keep_existing_violations_and_deduplicate_facts(
        self, spark, tmp_path, paths
    ):
        older = {"rating": 1, "ingestion_date": date(2024, 1, 1)}
        fact = facts(
            spark,
            *(
                {"product_id": product} | row
                for product in ("P1", None)
                for row in ({}, {}, older)
            ),
        )
        bridge = facts(
            spark,
            *({"product_id": product} for product in ("P2", "P2", None)),
            table=schema.BRIDGE,
        )
        stored = Warehouse(
            products(spark, "Pan", "Cup"), categories(spark, *paths), bridge, fact
        )
        folder = f"{tmp_path}/warehouse"
        refresh.import_warehouse(stored, folder)
        write_delivery_csv(tmp_path / "days/2024-03-01/feed.csv")
        write_delivery_csv(tmp_path / "days/2024-03-02/feed.csv", {"product_id": "P2"})
        write_delivery_csv(tmp_path / "days/2024-03-03/feed.csv", {"product_id": ""})
        refresh.apply_daily_deliveries(spark, f"{tmp_path}/days", folder)

        star = refresh.published(spark, folder).warehouse
        assert_same_rows(
            rows_of(star.fact, "product_id", "rating"),
            [("P1", 4.5), ("P2", 4.2), (None, 4.5)],
        )
        assert_same_rows(
            rows_of(star.bridge), rows_of(bridge) + [("P2", 2)] * (len(paths) - 1)
        )

    def test_storefront_merge_is_idempotent(
        self, spark, awkward_dir, standing, tmp_path
    ):
        refresh.import_warehouse(standing, str(tmp_path))
        exports = DataFolder(spark, awkward_dir).exports()
        (first_run, exported), (second_run, _) = (
            merge_storefront(exports, str(tmp_path)) for _ in range(2)
        )
        assert first_run.fact.count() == standing.fact.count() + exported.count() > 2
        assert_same_tables(second_run, first_run)

    def test_null_key_violates_unique_and_foreign_key_constraints(self, standing):
        tables = {
            table: df.replace("P1", None) for table, df in standing.tables.items()
        }
        product_id_tables = (schema.PRODUCTS, schema.BRIDGE, schema.FACT)
        expected = [name for table in product_id_tables for name in table.keys]
        expected += [f"fk_{table.name}_product_id" for table in product_id_tables[1:]]
        assert sorted(
            row.constraint_name for row in find_constraint_violations(tables).collect()
        ) == sorted(expected)

    def test_equal_values_in_different_key_columns_do_not_collide(self, spark):
        fact = facts(
            spark,
            {"product_id": "1", "category_key": 2},
            {"product_id": "2", "category_key": None},
        )
        products_df = products(spark, "Mug").replace("P1", "2")
        star = Warehouse(
            products_df,
            categories(spark, "1"),
            fact.select(*schema.BRIDGE.columns),
            fact,
        )
        dangling = [
            ("product_id", '{"product_id":"1"}'),
            ("category_key", '{"category_key":2}'),
        ]
        dangling += [("category_key", "{}")]
        child_tables = (schema.BRIDGE, schema.FACT)
        expected = [
            (f"fk_{table.name}_{column}", value)
            for table in child_tables
            for column, value in dangling
        ]
        assert_same_rows(
            rows_of(find_constraint_violations(star.tables)),
            [*expected, ("pk_bridge", '{"product_id":"2"}')],
        )

    def test_dimension_merge_is_idempotent(self, standing, feed, tmp_path):
        merges = {
            schema.PRODUCTS: dimensions.refresh_products,
            schema.CATEGORIES: dimensions.refresh_categories,
        }
        folder = str(tmp_path)
        for table, merge in merges.items():
            dimensions.import_dimension(table, standing.tables[table], folder)
            first_run = merge(feed, folder)
            second_run = merge(feed, folder)
            assert first_run.filter("action = 'inserted'").count() == 1
            assert second_run.filter("action IN ('inserted', 'updated')").isEmpty()
            assert_same_rows(
                rows_of(second_run, *table.columns), rows_of(first_run, *table.columns)
            )


class TestBackfill:
    DAYS = [date(2024, 1, day) for day in (20, 21, 22)]

    def feed(self, spark, *extra_rows, rating="4"):
        day_ends = [
            datetime(2024, 1, day.day, 23, 59, 59, tzinfo=timezone.utc)
            for day in self.DAYS
        ]
        return listings(
            spark,
            *({"scraped_at": ts, "rating": rating} for ts in [*day_ends, None]),
            *extra_rows,
        )

    def ratings(self, spark, folder):
        return dict(
            rows_of(
                backfill.read_daily_snapshots(spark, str(folder)),
                "ingestion_date",
                "rating",
            )
        )

    def test_rerun_overwrites_only_requested_partitions(self, spark, tmp_path):
        first, second, third = self.DAYS
        backfill.backfill_snapshots(self.feed(spark), str(tmp_path))
        backfill.backfill_snapshots(
            self.feed(spark, rating="5"), str(tmp_path), second, second, force=True
        )
        assert self.ratings(spark, tmp_path) == {first: 4, second: 5, third: 4}

        backfill.backfill_snapshots(
            self.feed(spark, rating="7"), str(tmp_path), first_day=third, force=True
        )
        assert self.ratings(spark, tmp_path) == {first: 4, second: 5}
        reasons = rows_of(
            spark.read.parquet(f"{tmp_path}/quarantine"),
            "ingestion_date",
            "reject_reason",
        )
        assert dict(reasons) == {None: "scrape_time", third: "rating_range"}

    def test_rewrites_changed_partitions_and_clears_empty_ones(self, spark, tmp_path):
        first, second, _ = self.DAYS
        for rating in (4, 5, 4):
            assert backfill.backfill_snapshots(
                listings(spark, {"rating": str(rating)}), str(tmp_path)
            ) == [first]
            assert self.ratings(spark, tmp_path) == {first: rating}

        moved_df = listings(
            spark, {"scraped_at": datetime(2024, 1, 21, tzinfo=timezone.utc)}
        )
        assert backfill.backfill_snapshots(moved_df, str(tmp_path)) == [first, second]
        assert self.ratings(spark, tmp_path) == {second: 4.2}
        assert backfill.backfill_snapshots(moved_df, str(tmp_path)) == []

    def test_restart_processes_incomplete_days_and_late_arriving_listings(
        self, spark, tmp_path, monkeypatch
    ):
        write_days = backfill._write_days

        def fail_after_writing_second_day(dated_df, folder, days):
            write_days(dated_df, folder, days)
            if days == [self.DAYS[1]]:
                stop()

        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(backfill, "_write_days", fail_after_writing_second_day)
            backfill.backfill_snapshots(
                self.feed(spark), str(tmp_path), days_per_step=1
            )

        assert backfill.backfill_snapshots(self.feed(spark), str(tmp_path)) == [
            *self.DAYS[1:],
            None,
        ]
        assert (
            backfill.backfill_snapshots(
                self.feed(spark, {"rating": "5"}), str(tmp_path)
            )
            == self.DAYS[:1]
        )
        assert self.ratings(spark, tmp_path) == dict(zip(self.DAYS, (5, 4, 4)))
        assert backfill.read_daily_snapshots(spark, str(tmp_path)).count() == 3


class TestArchive:
    EARLIER = date(2024, 1, 10)

    @pytest.fixture
    def snapshots(self, spark, tmp_path):
        corrected = {
            "product_id": "P1",
            "rating": 3,
            "loaded_at": datetime(2024, 1, 19, tzinfo=timezone.utc),
        }
        history = facts(
            spark,
            {},
            {},
            {"ingestion_date": self.EARLIER},
            corrected,
            corrected,
            table=schema.HISTORY,
        )
        snapshot_archive = archive.SnapshotArchive(spark, str(tmp_path))
        snapshot_archive.start_from(history)
        return snapshot_archive

    def assert_merged(self, snapshots):
        assert sorted(
            rows_of(snapshots.read(), "product_id", "rating", "source", "superseded")
        ) == [
            ("P1", None, "current", 2),
            ("P2", 4.5, "archive", 0),
            ("P3", 4.5, "archive", 0),
        ]

    def test_upsert_is_idempotent_and_leaves_other_partitions_untouched(
        self, spark, snapshots, tmp_path
    ):
        other_partition = (
            tmp_path / f"snapshot_archive.parquet/ingestion_date={self.EARLIER}"
        )
        files_before = list_data_files(other_partition)
        for _ in range(2):
            snapshots.upsert(facts(spark, {"rating": None}))
            self.assert_merged(snapshots)
        assert list_data_files(other_partition) == files_before != set()

    def test_retry_after_partial_partition_overwrite_loses_no_rows(
        self, spark, snapshots, monkeypatch
    ):
        replace_dates = archive.replace_dates

        def write_partially_and_fail(df, path):
            replace_dates(df.filter("product_id != 'P2'"), path)
            stop()

        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(archive, "replace_dates", write_partially_and_fail)
            snapshots.upsert(facts(spark, {"rating": None}))
        snapshots.upsert(facts(spark, {"rating": None}))
        self.assert_merged(snapshots)


def test_report_preserves_row_order_and_is_overwritten_on_rerun(
    spark, awkward_dir, empty_dir, tmp_path
):
    warehouse = DataFolder(spark, awkward_dir).warehouse
    tables = publish_report(warehouse, str(tmp_path))
    for name, section in REPORT_SECTIONS.items():
        expected = [
            (position, *row)
            for position, row in enumerate(rows_of(section.answer(warehouse)), start=1)
        ]
        assert rows_of(tables[name].orderBy("position")) == expected
    assert render_markdown(tables).count("\n| 1 | ") == len(REPORT_SECTIONS)

    publish_report(DataFolder(spark, empty_dir).warehouse, str(tmp_path))
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in REPORT_SECTIONS
    ] == [1] + [0] * 9


def test_dashboard_refresh_overwrites_entire_table(spark, tmp_path):
    for main_category in ("Old", "New"):
        table = refresh_dashboard(
            facts(spark, {}), categories(spark, main_category), str(tmp_path)
        )
    assert sorted(rows_of(table, "grouping_id", "cat_l1")) == list(
        enumerate(["New"] * 4 + [None] * 4)
    )

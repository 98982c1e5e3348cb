"""End-to-end tests that run the CLI commands in typical user workflows."""

from pathlib import Path

import pytest

from shelfline import cli
from shelfline.registry import get_named_queries
from shelfline.sources.delivery_files import write_delivery_files
from shelfline.sources.tables import DataFolder


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_query(run):
    lines = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, _ in lines] == list(get_named_queries())


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_named_queries() if f"- `{name}`: " not in readme] == []


def test_invalid_arguments_exit_with_status_2(run, awkward_dir, tmp_path):
    run("query", "kpi_trend", tmp_path, status=2)
    run("refresh", awkward_dir, tmp_path / "never_built", status=2)
    with pytest.raises(SystemExit, match="2"):
        run("--conf", "oops", "list")


def test_csv_to_report_pipeline(run, spark, awkward_dir, tmp_path):
    delivery_dir = tmp_path / "delivered"
    export_dir = tmp_path / "exported"
    warehouse_dir = tmp_path / "warehouse"
    write_delivery_files(DataFolder(spark, awkward_dir).deliveries, str(delivery_dir))

    assert "price_order" in run("gate", delivery_dir, tmp_path / "gate")
    run("etl", delivery_dir, export_dir, "--strict", status=1)
    run("etl", delivery_dir, export_dir, "--run-date", "2024-03-01")
    assert "loaded" in run("load", export_dir, warehouse_dir)
    assert "2024-03-01" in run(
        "sql", warehouse_dir, "SELECT max(ingestion_date) FROM fact_product_snapshot"
    )
    assert "## Best categories" in run("report", warehouse_dir, tmp_path / "report")
    run("query", "price_segments", warehouse_dir, "--save-to", tmp_path / "segments")
    assert "price_segment" in spark.read.parquet(f"{tmp_path}/segments").columns


def test_warehouse_maintenance_commands(run, awkward_dir, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    assert "rating_range" in run("check", awkward_dir, "--strict", status=1)
    run("build", awkward_dir, tmp_path / "fresh")
    run("adopt", awkward_dir, warehouse_dir)
    run("refresh", awkward_dir, warehouse_dir)
    run("archive", warehouse_dir, tmp_path / "archive", "--history-dir", awkward_dir)
    run(
        "backfill",
        awkward_dir,
        tmp_path / "daily",
        "--first-day",
        "2024-01-21",
        "--last-day",
        "2024-01-21",
    )
    run("dashboard", warehouse_dir, tmp_path / "dashboard")
    run("export", warehouse_dir, tmp_path / "export")
    for output in (
        "fresh",
        "warehouse/version=2",
        "archive",
        "daily",
        "dashboard",
        "export",
    ):
        assert any((tmp_path / output).rglob("part-*"))


def test_streaming_and_ml_commands(run, awkward_dir, tmp_path):
    assert "hour_start" in run(
        "stream", "quality-monitor", awkward_dir, tmp_path / "monitor"
    )
    assert "accuracy" in run("train", awkward_dir, tmp_path / "models")
    assert "predicted" in run("classify", awkward_dir, tmp_path / "models")

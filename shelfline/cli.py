"""Command-line interface: `python -m shelfline <command>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfline.errors import DataQualityError
from shelfline.functions.text import MISSING_MARKERS
from shelfline.listings.parsing import parse_listings
from shelfline.models.category_classifier import classify_catalog, classify_names
from shelfline.plans.archive import SnapshotArchive
from shelfline.plans.backfill import backfill_snapshots
from shelfline.plans.etl import run_catalog_etl
from shelfline.plans.export import export_warehouse
from shelfline.plans.gate import run_delivery_gate
from shelfline.plans.load import load_warehouse
from shelfline.plans.publish import render_markdown, publish_report, refresh_dashboard
from shelfline.plans.refresh import (
    apply_daily_deliveries,
    apply_deliveries,
    build_warehouse,
    import_warehouse,
    refresh_warehouse,
)
from shelfline.plans.storefront import merge_storefront
from shelfline.quality.feed import enforce_gate, build_gate_report
from shelfline.registry import get_named_queries
from shelfline.runtime.actions import cached
from shelfline.runtime.session import build_session
from shelfline.sources.csv_tables import read_csv_exports
from shelfline.sources.tables import DataFolder
from shelfline.sources.versions import Versions
from shelfline.streaming.best_listing import BestListing
from shelfline.streaming.category_activity import CategoryActivity
from shelfline.streaming.current_segments import CurrentSegments
from shelfline.streaming.deal_alerts import DealAlerts
from shelfline.streaming.file_ingest import FileIngest
from shelfline.streaming.price_changes import PriceChanges
from shelfline.streaming.quality_monitor import QualityMonitor

logger = logging.getLogger("shelfline")

_STREAM_JOBS = {
    "best-listing": BestListing,
    "category-activity": CategoryActivity,
    "current-segments": CurrentSegments,
    "deal-alerts": DealAlerts,
    "file-ingest": FileIngest,
    "price-changes": PriceChanges,
    "quality-monitor": QualityMonitor,
}

# Argument definitions for all commands. Each command accepts those that match its function's parameter names.
_ARGUMENTS = {
    "name": {
        "choices": list(get_named_queries()),
        "metavar": "name",
        "help": "a query, as shown by 'list'",
    },
    "job": {"choices": list(_STREAM_JOBS)},
    "statement": {"help": "Spark SQL over the four star tables"},
    "csv_dir": {"help": "folder of CSV files"},
    "days_dir": {
        "help": "folder with a folder of CSV files per day, named like 2024-01-31"
    },
    "data_dir": {"help": "folder of Parquet tables, or a warehouse folder"},
    "warehouse_dir": {"help": "folder that keeps the versions of the warehouse"},
    "model_dir": {"help": "folder of saved models"},
    "output_dir": {"help": "folder to write to"},
    "--history-dir": {
        "help": "folder with an unsettled snapshot_history to start the archive from"
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "date of the new fact rows (default: today)",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "first UTC day (default: the earliest)",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "last UTC day (default: the latest)",
    },
    "--strict": {"action": "store_true", "help": "fail if any listing breaks a rule"},
    "--repair": {
        "action": "store_true",
        "help": "correct faulty prices, discounts and ratings first",
    },
    "--repeat-leaf": {
        "action": "store_true",
        "help": "repeat the leaf in paths, as earlier reports did",
    },
    "--missing": {
        "nargs": "*",
        "default": MISSING_MARKERS,
        "metavar": "TEXT",
        "help": f"the texts that stand for a missing value (default: {' '.join(MISSING_MARKERS)})",
    },
    "--force": {"action": "store_true", "help": "also rewrite days that are finished"},
    "--interval": {
        "help": "keep running, and look for new files this often, such as '1 minute'"
    },
    "--save-to": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 20, "help": "rows to show (default: 20)"},
}


def _open_data_folder(spark: SparkSession, data_dir: str) -> DataFolder:
    version_store = Versions(spark, data_dir)
    return DataFolder(
        spark, version_store.latest() if version_store.published() else data_dir
    )


def _write_or_show(df: DataFrame, save_to: str | None, rows: int) -> None:
    if save_to:
        df.write.parquet(save_to)
    else:
        df.show(rows, truncate=60)


def query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None, rows: int
) -> None:
    """Run a named query."""
    _write_or_show(
        get_named_queries()[name](spark, _open_data_folder(spark, data_dir).folder),
        save_to,
        rows,
    )


def sql(
    spark: SparkSession, data_dir: str, statement: str, save_to: str | None, rows: int
) -> None:
    """Run a SQL statement over the warehouse."""
    _open_data_folder(spark, data_dir).warehouse.register_views()
    _write_or_show(spark.sql(statement), save_to, rows)


def etl(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    run_date: date | None,
    strict: bool,
    repair: bool,
    repeat_leaf: bool,
    missing: Sequence[str],
) -> None:
    """Transform CSV listings into the four star schema tables and export them as CSV."""
    options = {
        "strict": strict,
        "repair": repair,
        "repeat_leaf": repeat_leaf,
        "missing_markers": missing,
    }
    run_catalog_etl(spark, csv_dir, output_dir, run_date, **options)


def gate(
    spark: SparkSession, csv_dir: str, output_dir: str, missing: Sequence[str]
) -> None:
    """Validate each delivered CSV file and quarantine those that fail."""
    run_delivery_gate(spark, csv_dir, output_dir, missing).groupBy(
        "passed", "failed_check"
    ).count().show()


def check(
    spark: SparkSession, data_dir: str, strict: bool, missing: Sequence[str]
) -> None:
    """Count the feed's violations of each quality rule."""
    with cached(
        build_gate_report(
            parse_listings(_open_data_folder(spark, data_dir).listings, missing)
        )
    ) as report_df:
        report_df.show()
        if strict:
            enforce_gate(report_df)


def load(spark: SparkSession, csv_dir: str, warehouse_dir: str) -> None:
    """Load CSV exports of the star schema tables into the warehouse, enforcing its constraints."""
    outcomes_df = load_warehouse(read_csv_exports(spark, csv_dir), warehouse_dir)
    outcomes_df.groupBy("table_name", "outcome").count().orderBy(
        "table_name", "outcome"
    ).show()


def build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    run_date: date | None,
    missing: Sequence[str],
) -> None:
    """Build a warehouse from scratch using the listing feed."""
    build_warehouse(
        _open_data_folder(spark, data_dir).listings,
        warehouse_dir,
        run_date,
        missing_markers=missing,
    )


def adopt(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Import existing star schema tables into a warehouse folder."""
    import_warehouse(_open_data_folder(spark, data_dir).warehouse, warehouse_dir)


def refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    run_date: date | None,
    missing: Sequence[str],
) -> None:
    """Apply the listing feed to the warehouse."""
    refresh_warehouse(
        _open_data_folder(spark, data_dir).listings, warehouse_dir, run_date, missing
    )


def apply(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str,
    run_date: date | None,
    missing: Sequence[str],
) -> None:
    """Apply one day's CSV listings to the warehouse."""
    apply_deliveries(spark, csv_dir, warehouse_dir, run_date, missing)


def daily(
    spark: SparkSession, days_dir: str, warehouse_dir: str, missing: Sequence[str]
) -> None:
    """Apply the CSV listings for each day not yet loaded into the warehouse."""
    logger.info(
        "Applied %d days.",
        len(apply_daily_deliveries(spark, days_dir, warehouse_dir, missing)),
    )


def merge(spark: SparkSession, csv_dir: str, warehouse_dir: str) -> None:
    """Merge another storefront's CSV exports of the star schema tables into the warehouse."""
    merge_storefront(read_csv_exports(spark, csv_dir), warehouse_dir)


def backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_day: date | None,
    last_day: date | None,
    force: bool,
    missing: Sequence[str],
) -> None:
    """Build one snapshot per scrape day."""
    listings_df = _open_data_folder(spark, data_dir).listings
    days = backfill_snapshots(
        listings_df, output_dir, first_day, last_day, force, missing_markers=missing
    )
    logger.info("Wrote %d days.", sum(day is not None for day in days))


def archive(
    spark: SparkSession, data_dir: str, output_dir: str, history_dir: str | None
) -> None:
    """Upsert the current snapshot into the archive."""
    snapshot_archive = SnapshotArchive(spark, output_dir)
    if history_dir:
        snapshot_archive.start_from(DataFolder(spark, history_dir).history)
    snapshot_archive.upsert(_open_data_folder(spark, data_dir).fact)


def export(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Export the warehouse as CSV."""
    export_warehouse(_open_data_folder(spark, data_dir).warehouse, output_dir)


def report(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Publish the ten tables of the merchandising report, and print them as Markdown."""
    print(
        render_markdown(
            publish_report(_open_data_folder(spark, data_dir).warehouse, output_dir)
        )
    )


def dashboard(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Publish the dashboard table."""
    data = _open_data_folder(spark, data_dir)
    refresh_dashboard(data.fact, data.categories, output_dir)


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str,
    interval: str | None,
    rows: int,
) -> None:
    """Run a streaming job, by default until all available data is processed."""
    _STREAM_JOBS[job].run_over(DataFolder(spark, data_dir), output_dir, interval).show(
        rows, truncate=60
    )


def train(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Train and save the category classifier."""
    data = _open_data_folder(spark, data_dir)
    holdout_df = classify_catalog(
        data.products, data.fact, data.categories, model_dir
    ).filter("held_out")
    holdout_df.selectExpr(
        "count(*) AS held_out", "avg(int(predicted = label)) AS accuracy"
    ).show()


def classify(
    spark: SparkSession, data_dir: str, model_dir: str, save_to: str | None, rows: int
) -> None:
    """Predict the main category of the feed's listings with the saved classifier."""
    names_df = _open_data_folder(spark, data_dir).listings.select(
        "src_order", "product_id", "product_name"
    )
    _write_or_show(classify_names(names_df, model_dir), save_to, rows)


_COMMANDS: Sequence[Callable[..., None]] = (
    query,
    sql,
    report,
    dashboard,
    etl,
    gate,
    check,
    load,
    build,
    adopt,
    refresh,
    apply,
    daily,
    merge,
    backfill,
    archive,
    export,
    stream,
    train,
    classify,
)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfline", description="Product-catalog analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, else local)"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            flag = (
                parameter
                if parameter in _ARGUMENTS
                else "--" + parameter.replace("_", "-")
            )
            subparser.add_argument(flag, **_ARGUMENTS[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if an enforced data quality rule fails, and 2 for an invalid argument."""
    args = vars(_build_parser().parse_args(argv))
    command, master, spark_conf = (
        args.pop(name) for name in ("command", "master", "conf")
    )
    if command is None:
        for name, query_fn in get_named_queries().items():
            print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        command(build_session(master, dict(spark_conf)), **args)
    except DataQualityError as error:
        logger.error("%s", error)
        return 1
    except (AnalysisException, FileNotFoundError) as error:
        logger.error("%s", error)
        return 2
    return 0

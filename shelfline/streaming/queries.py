"""Named queries that run a streaming job over all available data in a folder and return its result table.

Given the `output_dir` of an earlier call, a query processes only the files added since that call.
Without one, it starts from scratch in a new folder under the session's checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.rounding import cast_decimals_to_double
from shelfline.runtime.scratch import new_scratch_path
from shelfline.sources.tables import DataFolder
from shelfline.streaming.best_listing import BestListing
from shelfline.streaming.category_activity import CategoryActivity
from shelfline.streaming.current_segments import CurrentSegments
from shelfline.streaming.deal_alerts import DealAlerts
from shelfline.streaming.file_ingest import FileIngest
from shelfline.streaming.job import StreamJob
from shelfline.streaming.price_changes import PriceChanges
from shelfline.streaming.quality_monitor import QualityMonitor


def _run_stream_job(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    return cast_decimals_to_double(
        job_class.run_over(
            DataFolder(spark, data_dir), output_dir or new_scratch_path(spark, "stream")
        )
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV delivery once into the cleaned and quarantine tables, and return the file ledger."""
    return _run_stream_job(FileIngest, spark, data_dir, output_dir)


def stream_best_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the best accepted listing so far for each product."""
    return _run_stream_job(BestListing, spark, data_dir, output_dir)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly counts of the listings that violate each rule."""
    return _run_stream_job(QualityMonitor, spark, data_dir, output_dir)


def stream_deal_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one alert per product and day on which a deal was priced below the warehouse price."""
    return _run_stream_job(DealAlerts, spark, data_dir, output_dir)


def stream_price_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each product's price changes, detected in event-time order."""
    return _run_stream_job(PriceChanges, spark, data_dir, output_dir)


def stream_category_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return listing, product, price and discount metrics per main category over a 24-hour sliding window."""
    return _run_stream_job(CategoryActivity, spark, data_dir, output_dir)


def stream_current_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the price segment report based on each product's latest loaded snapshot."""
    return _run_stream_job(CurrentSegments, spark, data_dir, output_dir)

"""Strict file-level validation of deliveries: one invalid record rejects the whole file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, every, expr, some, when, zeroifnull

from shelfline.functions.labels import first_matching_label
from shelfline.functions.text import MISSING_MARKERS
from shelfline.listings.parsing import parse_listings
from shelfline.listings.rules import (
    GATE_RULES,
    accepted,
    with_csv_rule,
    add_reject_reason,
)
from shelfline.operators.joins import broadcast_if_small
from shelfline.runtime.actions import run_concurrently
from shelfline.schema import LISTING_COLUMNS
from shelfline.sources.csv_records import list_files, read_records
from shelfline.sources.csv_syntax import has_complete_header
from shelfline.sources.deliveries import parse_listing_columns, with_file_identity
from shelfline.sources.delivery_files import copy_deliveries
from shelfline.sources.staging import staged
from shelfline.sources.tables import overwrite_parquet
from shelfline.sources.versions import Versions

_DELIVERY_RULES = with_csv_rule(GATE_RULES)


def run_delivery_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Validate each CSV file in `input_dir` and return one result per file, with its first failed check.

    Each run publishes a new version in `output_dir` containing the results in `verdicts`, the records of passing files
    in `cleaned`, and a copy of each failing file under `set_aside/<failed check>`. Nothing carries over between runs.
    """
    records_df = read_records(spark, input_dir, LISTING_COLUMNS).withColumn(
        "complete_header", has_complete_header()
    )
    parsed_df = parse_listings(
        parse_listing_columns(records_df, missing_markers), missing_markers
    )
    version_store = Versions(spark, output_dir)

    with staged(
        add_reject_reason(parsed_df, _DELIVERY_RULES)
    ) as validated_df, version_store.publish(
        version_store.unused_number()
    ) as version_dir:
        results_df = overwrite_parquet(
            _validate_files(list_files(spark, input_dir), validated_df),
            f"{version_dir}/verdicts",
        )
        failed_files_df = results_df.filter("NOT passed").select(
            "file_path", col("failed_check").alias("subfolder")
        )
        cleaned_df = accepted(validated_df).join(
            broadcast_if_small(failed_files_df), "file_path", "left_anti"
        )
        run_concurrently(
            spark,
            lambda: overwrite_parquet(
                with_file_identity(cleaned_df.drop("complete_header")),
                f"{version_dir}/cleaned",
            ),
            lambda: copy_deliveries(
                failed_files_df, input_dir, f"{version_dir}/set_aside"
            ),
        )
    return results_df


def _validate_files(files_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    # Header rows are validated too, but only the quoting rule applies to them.
    reject_reason = expr(
        "if(record_no IS NOT NULL OR reject_reason = 'quoting', reject_reason, NULL)"
    )
    failure_conditions = {"header": ~every("complete_header")} | {
        rule: some(reject_reason == rule) for rule in _DELIVERY_RULES
    }
    file_summary_df = validated_df.groupBy("file_path").agg(
        count("record_no").alias("records"),
        first_matching_label(failure_conditions).alias("fault"),
    )
    failed_check = when(col("records").isNull(), "header").otherwise(col("fault"))
    results_df = files_df.join(file_summary_df, "file_path", "full").select(
        "file_path",
        zeroifnull("records").alias("records"),
        failed_check.isNull().alias("passed"),
        failed_check.alias("failed_check"),
    )
    return with_file_identity(results_df)

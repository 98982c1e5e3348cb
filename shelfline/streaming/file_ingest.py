"""Ingest CSV deliveries as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2

from shelfline.listings.parsing import parse_listings
from shelfline.listings.rules import (
    ACCEPTANCE_RULES,
    accepted,
    with_csv_rule,
    rejected,
    add_reject_reason,
)
from shelfline.runtime.actions import run_concurrently
from shelfline.runtime.scratch import checkpoint
from shelfline.schema import (
    DELIVERIES,
    FACT,
    LISTING_COLUMNS,
    LISTINGS,
    MEASURES,
    PRODUCTS,
)
from shelfline.sources.deliveries import parse_raw_listings, split_records
from shelfline.sources.staging import staged
from shelfline.streaming.job import StreamJob
from shelfline.streaming.tables import AppendTable, UpsertTable, aggregate_by_key

_RECORD_LOCATION_SCHEMA = "digest string, file_id bigint, record_no bigint"
_CLEANED_SCHEMA = f"{_RECORD_LOCATION_SCHEMA}, {PRODUCTS.ddl}, category_path string, cat_depth int, {FACT.ddl_of(MEASURES)}"
_QUARANTINE_SCHEMA = f"{_RECORD_LOCATION_SCHEMA}, reject_reason string, {LISTINGS.ddl_of(LISTING_COLUMNS)}"
_LEDGER_SCHEMA = "digest string, file_id bigint, copies bigint, records bigint, accepted bigint, rejected bigint"


class FileIngest(StreamJob):
    """Appends each delivery's records to `cleaned` or `quarantine`, and tracks ingested files in `ledger`.

    Files are deduplicated by SHA-256 `digest`. A delivery's records are ingested once, under the ID of the
    first copy to arrive. The ledger stores its lowest file ID and the number of copies.
    """

    source = DELIVERIES

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.cleaned = AppendTable(spark, f"{output_dir}/cleaned", _CLEANED_SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA
        )
        self.ledger = UpsertTable(
            spark,
            f"{output_dir}/ledger",
            _LEDGER_SCHEMA,
            aggregate_by_key("sum", "digest", file_id="min"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("file_id", "csv_text")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        by_digest = batch_df.groupBy(sha2("csv_text", 256).alias("digest"))
        distinct_files = checkpoint(
            by_digest.agg(F.min("file_id").alias("file_id"), count("*").alias("copies"))
        )
        new_files = distinct_files.join(
            self.ledger.read(before=batch_id), "digest", "left_anti"
        ).drop("copies")
        # Repartition so that a very large delivery is not parsed by a single task.
        records = split_records(batch_df.join(new_files, "file_id")).repartition(
            "file_id", "record_no"
        )

        with staged(
            add_reject_reason(
                parse_listings(parse_raw_listings(records)),
                with_csv_rule(ACCEPTANCE_RULES),
            )
        ) as validated:
            run_concurrently(
                self.spark,
                lambda: self.cleaned.write(accepted(validated), batch_id),
                lambda: self.quarantine.write(rejected(validated), batch_id),
            )
            record_counts = validated.groupBy("digest").agg(
                count("*").alias("records"),
                count_if(col("reject_reason").isNull()).alias("accepted"),
                count("reject_reason").alias("rejected"),
            )
            self.ledger.write(
                distinct_files.join(record_counts, "digest", "left").fillna(0), batch_id
            )

    def result(self) -> DataFrame:
        return self.ledger.read().drop("digest")

"""Incrementally update the price segment report as snapshots are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from shelfline.insights.platform import (
    compute_segment_metrics,
    compute_segment_subtotals,
)
from shelfline.schema import FACT, HISTORY
from shelfline.streaming.job import StreamJob
from shelfline.streaming.tables import (
    ProductTable,
    UpsertTable,
    aggregate_by_key,
    keep_latest,
)


class CurrentSegments(StreamJob):
    """Maintains each product's latest row in `products`, and the subtotals of those rows in `segments`.

    When a product's row changes, the old row is retracted from its segment and the new row is added to its
    own, so each batch aggregates only the affected products.
    """

    source = HISTORY

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.products = ProductTable(
            spark, f"{output_dir}/products", FACT.ddl, keep_latest("product_id")
        )
        segments_ddl = (
            compute_segment_subtotals(self.products.read(before=0))
            .schema.toNullable()
            .toDDL()
        )
        sum_by_segment = aggregate_by_key("sum", "price_segment")
        self.segments = UpsertTable(
            spark,
            f"{output_dir}/segments",
            segments_ddl,
            sum_by_segment,
            compact_every=1,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct(*FACT.columns), struct("ingestion_date", "loaded_at")
        )
        return (
            stream.groupBy("product_id")
            .agg(latest_row.alias("newest"))
            .select("newest.*")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_products = self.products.write(batch_df, batch_id)
        previous_products = self.products.read_for(updated_products, before=batch_id)
        old_subtotals = compute_segment_subtotals(
            previous_products.join(updated_products, "product_id", "left_semi")
        )
        retractions = old_subtotals.withColumns(
            {name: -col(name) for name in old_subtotals.drop("price_segment").columns}
        )
        self.segments.write(
            compute_segment_subtotals(updated_products).unionByName(retractions),
            batch_id,
        )

    def result(self) -> DataFrame:
        return compute_segment_metrics(self.segments.read().filter(col("rows") > 0))

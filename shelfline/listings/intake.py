"""Ingestion step shared by all batch jobs: validate listings, then deduplicate them by product."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from shelfline.errors import DataQualityError
from shelfline.listings.dedupe import FEED_ORDER, listing_rank
from shelfline.listings.rules import (
    ACCEPTANCE_RULES,
    accepted,
    rejected,
    add_reject_reason,
)
from shelfline.sources.staging import staged


@dataclass(frozen=True)
class IngestionResult:
    """Deduplicated valid listings and rejected listings. The `listings` column counts the input rows per row."""

    outcome: DataFrame
    rules: Sequence[str]

    @property
    def best(self) -> DataFrame:
        """The top-ranked valid listing for each product, cleaned and typed, with its `listings` count."""
        return accepted(self.outcome)

    @property
    def rejected(self) -> DataFrame:
        """The rejected listings, with their raw values and `reject_reason`."""
        return rejected(self.outcome.drop("listings"))

    def tally(self) -> dict[str | None, int]:
        """Return listing counts by reject reason. Valid listings are counted under the `None` key."""
        return dict(
            self.outcome.groupBy("reject_reason").agg(F.sum("listings")).collect()
        )

    def assert_none_rejected(self) -> None:
        """Raise `DataQualityError` for the first rule in `rules` that rejected any listing."""
        counts_by_reason = self.tally()
        for rule in self.rules:
            if rule in counts_by_reason:
                raise DataQualityError(
                    f"{counts_by_reason[rule]} listings break the rule '{rule}'."
                )

    def quarantine(self, output_dir: str) -> None:
        """Write the rejected listings to `<output_dir>/quarantine` as Parquet, overwriting existing data."""
        self.rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine")


@contextmanager
def take_in(
    parsed: DataFrame,
    rules: Sequence[str] = ACCEPTANCE_RULES,
    arrival: Sequence[str] = FEED_ORDER,
    per: Sequence[str] = ("product_id",),
) -> Iterator[IngestionResult]:
    """Validate and deduplicate parsed listings, yielding a result for use inside the `with` block.

    The `arrival` columns must uniquely identify a row. Each rejected listing forms its own group, so the feed
    is read and parsed once and only the much smaller result is staged. Partial aggregation reduces skew from
    hot product keys before the shuffle.
    """
    is_rejected = col("reject_reason").isNotNull()
    validated = add_reject_reason(parsed, rules)
    deduplicated = (
        validated.groupBy(*per, when(is_rejected, struct(*arrival)))
        .agg(
            min_by(struct(*validated.columns), listing_rank(arrival)).alias("winner"),
            count("*").alias("listings"),
        )
        .select("winner.*", "listings")
    )
    with staged(deduplicated) as staged_df:
        yield IngestionResult(staged_df, rules)

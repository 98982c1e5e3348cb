"""Merchandising business rules: price segments, discount ranges, deals, hidden gems and value scores."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shelfline.functions.rounding import rounded_percent, rounded_ratio

# Report thresholds. Rating thresholds are inclusive; discount and review thresholds are exclusive.
GOOD_RATING = 4.0
EXCELLENT_RATING = 4.5
DEEP_DISCOUNT = 50
POPULAR_REVIEWS = 1000
# Categories with fewer products are too small for meaningful statistics.
MIN_CATEGORY_SIZE = 5


@dataclass(frozen=True)
class Buckets:
    """Labelled ranges of a measure. Each limit is the inclusive lower bound of the next bucket."""

    limits: tuple[int, ...]
    labels: tuple[str | int, ...]

    def of(self, value: Column) -> Column:
        """Return the value's bucket label. Nulls match no limit, so they fall into the last bucket."""
        branches = [
            when(value < limit, label) for limit, label in zip(self.limits, self.labels)
        ]
        return coalesce(*branches, lit(self.labels[-1]))


# Buckets used in the published reports, by selling price and by advertised discount.
PRICE_SEGMENTS = Buckets(
    (500, 2000, 5000),
    ("Budget (0-500)", "Mid-Range (500-2000)", "Premium (2000-5000)", "Luxury (5000+)"),
)
DISCOUNT_RANGES = Buckets(
    (20, 50),
    ("Low Discount (0-20%)", "Medium Discount (20-50%)", "High Discount (50%+)"),
)


def rated_at_least(min_rating: float) -> Column:
    """Build a minimum-rating filter. The bound is a decimal because a float would prevent predicate pushdown."""
    return col("rating") >= lit(Decimal(str(min_rating)))


@dataclass(frozen=True)
class DealRule:
    """Thresholds for a deal: a product with a good rating, many reviews and a deep discount."""

    min_rating: float = GOOD_RATING
    min_reviews: int = 100
    discount_above: int = DEEP_DISCOUNT

    def holds(self) -> Column:
        return (
            rated_at_least(self.min_rating)
            & (col("rating_count") >= self.min_reviews)
            & (col("discount_percentage") > self.discount_above)
        )


@dataclass(frozen=True)
class GemRule:
    """Thresholds for a hidden gem: a product with an excellent rating, many reviews and a low price."""

    min_rating: float = EXCELLENT_RATING
    min_reviews: int = 500
    max_price: int = 1000

    def holds(self) -> Column:
        return (
            rated_at_least(self.min_rating)
            & (col("rating_count") >= self.min_reviews)
            & (col("discounted_price") <= self.max_price)
        )


DEAL = DealRule()
GEM = GemRule()


def price_segment() -> Column:
    """Bucket the selling price into a `price_segment` column."""
    return PRICE_SEGMENTS.of(col("discounted_price")).alias("price_segment")


def rating_bucket() -> Column:
    """Round the rating to whole stars as `rating_bucket`; 4.5 rounds up to 5."""
    return F.round("rating").cast("int").alias("rating_bucket")


def value_score() -> Column:
    """Return rating * review count / selling price to four decimal places, or null if the price is 0."""
    return rounded_ratio(
        col("rating") * col("rating_count"), col("discounted_price"), places=4
    )


def implied_discount(selling_price: Column, list_price: Column) -> Column:
    """Return the discount percentage implied by the two prices, or null if the list price is 0."""
    return rounded_percent(list_price - selling_price, list_price)

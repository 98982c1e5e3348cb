"""Upsell alternatives and Pareto frontiers within each product category.

A self-join would be quadratic in the size of a category, so both are computed with running aggregates
ordered by price instead.
"""

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    col,
    desc,
    explode,
    getbit,
    inline,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shelfline.operators.joins import join_null_safe
from shelfline.operators.running import (
    with_running_aggregates,
    running_max,
    running_min,
)
from shelfline.warehouse.current import newest_facts

_CENT = Decimal("0.01")
_PRICE_CEILING = 10**8


def _price_band(price: Column, markup: Decimal) -> Column:
    """Return the price's band index. Each band starts just above `markup` times the previous band's lower bound."""
    lower_bounds = [_CENT]
    while lower_bounds[-1] < _PRICE_CEILING:
        lower_bounds.append(
            (lower_bounds[-1] * markup).quantize(_CENT, ROUND_FLOOR) + _CENT
        )
    return array_size(F.filter(lit(lower_bounds), lambda bound: bound <= price))


def find_upsell_alternatives(
    fact: DataFrame, markup: Decimal = Decimal("1.5"), min_reviews: int = 100
) -> DataFrame:
    """For each product, find the best higher-rated, higher-priced one in its category, up to `markup` times its price.

    Candidates are ranked by highest rating, then lowest price and id. A product's candidate price range always
    consists of the rest of its own price band and a prefix of the next. A descending sweep of its own band and
    an ascending sweep of the next therefore cover exactly its candidates.
    """
    if markup <= 1:
        raise ValueError("The markup must be above 1.")
    price = col("discounted_price")
    point_keys = ["category_key", "discounted_price"]
    products = newest_facts(fact).filter((price > 0) & col("rating").isNotNull())

    offer = struct((-col("rating")).alias("negated_rating"), price, "product_id")
    best_offer = F.min(when(col("rating_count") >= min_reviews, offer))
    price_points = products.groupBy(*point_keys).agg(
        best_offer.alias("offer"), _price_band(price, markup).alias("band")
    )

    def build_sweep_event(
        band: Column,
        ascending: bool,
        position: Column,
        is_query: bool,
        is_candidate: bool,
    ) -> Column:
        return struct(
            band.alias("band"),
            lit(ascending).alias("upward"),
            position.alias("at"),
            lit(is_query).alias("asks"),
            when(lit(is_candidate), col("offer")).alias("offer"),
        )

    events = array(
        build_sweep_event(
            col("band"),
            ascending=False,
            position=-price,
            is_query=True,
            is_candidate=True,
        ),
        build_sweep_event(
            col("band"),
            ascending=True,
            position=price,
            is_query=False,
            is_candidate=True,
        ),
        build_sweep_event(
            col("band") + 1,
            ascending=True,
            position=price * lit(markup),
            is_query=True,
            is_candidate=False,
        ),
    )
    with_running_best = with_running_aggregates(
        price_points.select(*point_keys, inline(events)),
        ["category_key", "band", "upward"],
        ["at", "asks"],
        best=running_min(col("offer")),
    )
    best_candidates = (
        with_running_best.filter("asks")
        .groupBy(*point_keys)
        .agg(F.min("best").alias("best"))
    )

    upsell = when(-col("best.negated_rating") > col("rating"), col("best"))
    return join_null_safe(products, best_candidates, point_keys).select(
        "product_id",
        price,
        "rating",
        upsell.product_id.alias("upsell_id"),
        upsell.discounted_price.alias("upsell_price"),
        (-upsell.negated_rating).alias("upsell_rating"),
    )


def compute_price_rating_frontier(fact: DataFrame) -> DataFrame:
    """Return the products on their category's Pareto frontier of price, rating and review count."""
    point_keys = ["category_key", "discounted_price", "rating", "rating_count"]
    products = newest_facts(fact).filter(
        "discounted_price > 0 AND rating > 0 AND rating_count > 0"
    )
    rating_bits = max(
        1, int(100 * (fact.agg(F.max("rating")).first()[0] or 0))
    ).bit_length()
    frontier = _filter_undominated_across_ratings(
        _filter_undominated_within_rating(products), point_keys, rating_bits
    )
    return join_null_safe(products, frontier, point_keys, "left_semi").select(
        "product_id", *point_keys
    )


def _filter_undominated_within_rating(products: DataFrame) -> DataFrame:
    """Return the distinct points with more reviews than every other equally rated point at the same or a lower price."""
    review_count = col("rating_count")
    points = products.groupBy("category_key", "rating", "discounted_price")
    with_running_max = with_running_aggregates(
        points.agg(F.max(review_count).alias("rating_count")),
        ["category_key", "rating"],
        ["discounted_price"],
        to_beat=running_max(review_count),
    )
    return with_running_max.filter(review_count > zeroifnull("to_beat")).drop("to_beat")


def _filter_undominated_across_ratings(
    points: DataFrame, point_keys: list[str], rating_bits: int
) -> DataFrame:
    """Return the points with more reviews than every higher-rated point at the same or a lower price.

    One rating exceeds another if and only if, at some bit, it has a 1, the other has a 0, and their higher bits
    match. One sweep per bit position and high-bit prefix therefore compares each point with all higher-rated ones.
    """
    scaled_rating = (col("rating") * 100).cast("int")
    points_by_bit = points.withColumn(
        "bit", explode(sequence(lit(0), lit(rating_bits - 1)))
    ).withColumns(
        {
            "higher_bits": call_function("shiftright", scaled_rating, col("bit") + 1),
            "is_rival": getbit(scaled_rating, col("bit")) == 1,
        }
    )
    with_running_max = with_running_aggregates(
        points_by_bit,
        ["category_key", "bit", "higher_bits"],
        ["discounted_price", desc("is_rival")],
        to_beat=running_max(when(col("is_rival"), col("rating_count"))),
    )
    max_competitor_reviews = F.max(when(~col("is_rival"), col("to_beat")))
    review_thresholds = with_running_max.groupBy(*point_keys).agg(
        zeroifnull(max_competitor_reviews).alias("to_beat")
    )
    return review_thresholds.filter(col("rating_count") > col("to_beat")).drop(
        "to_beat"
    )

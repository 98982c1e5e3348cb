-- uses: segment_ranges
SELECT price_segment,
    count(*) AS product_count,
    round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
    round(100 * sum(discount_percentage) / count(discount_percentage)) / 100 AS avg_discount,
    round(100 * sum(rating_count) / count(rating_count)) / 100 AS avg_reviews
FROM fact_product_snapshot ASOF JOIN segment_ranges ON coalesce(discounted_price, 1e10) >= lowest_price
GROUP BY ALL
ORDER BY avg_rating DESC NULLS FIRST, price_segment

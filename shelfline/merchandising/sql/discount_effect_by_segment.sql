-- uses: newest_facts, segment_ranges
WITH ranked AS (
    SELECT cat_l1, price_segment, discount_percentage, rating,
        (rank() OVER by_discount + count(*) OVER by_discount) / 2 AS discount_rank,
        (rank() OVER by_reviews + count(*) OVER by_reviews) / 2 AS review_rank
    FROM newest_facts
    JOIN dim_category USING (category_key)
    ASOF JOIN segment_ranges ON coalesce(discounted_price, 1e10) >= lowest_price
    WHERE discount_percentage IS NOT NULL AND rating > 0 AND rating_count >= 0
    WINDOW by_discount AS (PARTITION BY cat_l1, price_segment ORDER BY discount_percentage),
        by_reviews AS (PARTITION BY cat_l1, price_segment ORDER BY rating_count)
)
SELECT cat_l1, price_segment,
    count(*) AS product_count,
    round(nullif(corr(discount_percentage, rating), 'NaN'), 6) AS corr_rating,
    round(nullif(corr(discount_rank, review_rank), 'NaN'), 6) AS corr_reviews
FROM ranked
GROUP BY ALL
HAVING product_count >= 5

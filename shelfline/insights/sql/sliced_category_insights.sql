-- uses: reported_facts
WITH leaves AS (
    SELECT cat_l1, price_segment, cat_leaf AS category,
        count(*) AS product_count,
        round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
        round(10000 * count(*) FILTER (rating >= 4.5) / count(*)) / 100 AS pct_high_rated,
        coalesce(sum(rating_count), 0)::BIGINT AS total_reviews
    FROM reported_facts
    WHERE rating >= 4
    GROUP BY ALL
    HAVING product_count >= 5
)
SELECT cat_l1, price_segment,
    row_number() OVER (
        PARTITION BY cat_l1, price_segment ORDER BY avg_rating DESC, total_reviews DESC, category NULLS LAST
    )::INT AS position,
    category, product_count, avg_rating, pct_high_rated, total_reviews
FROM leaves
QUALIFY position <= 10

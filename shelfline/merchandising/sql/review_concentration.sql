-- uses: newest_facts
WITH ranked AS (
    SELECT cat_l1, reviews,
        row_number() OVER most_first AS place,
        sum(reviews) OVER most_first AS reviews_so_far,
        count(*) OVER (PARTITION BY cat_l1) AS product_count,
        sum(reviews) OVER (PARTITION BY cat_l1)::BIGINT AS total_reviews
    FROM (SELECT *, greatest(rating_count, 0) AS reviews FROM newest_facts)
    JOIN dim_category USING (category_key)
    WINDOW most_first AS (PARTITION BY cat_l1 ORDER BY reviews DESC, product_id)
)
SELECT cat_l1, product_count, total_reviews,
    min(place) FILTER (5 * reviews_so_far >= 4 * total_reviews) AS products_for_80pct,
    round(10000 * sum(reviews) FILTER (place <= ceil(product_count / 10)) / total_reviews) / 100
        AS top_decile_pct
FROM ranked
WHERE total_reviews > 0
GROUP BY cat_l1, product_count, total_reviews

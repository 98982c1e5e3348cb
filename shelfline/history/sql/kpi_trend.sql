-- uses: observations
WITH figures AS (
    SELECT cat_l1, ingestion_date,
        count(*) AS total_products,
        sum(rating_count)::BIGINT AS total_reviews,
        round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
        round(100 * sum(discount_percentage) / count(discount_percentage)) / 100 AS avg_discount,
        round(100 * sum(discounted_price) / count(discounted_price)) / 100 AS avg_selling_price
    FROM observations JOIN dim_category USING (category_key)
    GROUP BY ALL
)
SELECT *,
    total_products - lag(total_products) OVER by_date AS products_change,
    round(100 * (avg_rating - lag(avg_rating) OVER by_date)) / 100 AS rating_change
FROM figures
WINDOW by_date AS (PARTITION BY cat_l1 ORDER BY ingestion_date)

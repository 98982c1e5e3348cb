WITH ranges (discount_range, lowest_discount) AS (
    VALUES ('Low Discount (0-20%)', -1e10), ('Medium Discount (20-50%)', 20), ('High Discount (50%+)', 50)
)
SELECT discount_range,
    count(*) AS product_count,
    round(100 * sum(rating) / count(rating)) / 100 AS average_rating,
    round(100 * sum(rating_count) / count(rating_count)) / 100 AS avg_reviews,
    round(100 * sum(discounted_price) / count(discounted_price)) / 100 AS avg_final_price
FROM fact_product_snapshot ASOF JOIN ranges ON coalesce(discount_percentage, 1e10) >= lowest_discount
GROUP BY ALL
ORDER BY average_rating DESC NULLS FIRST, discount_range

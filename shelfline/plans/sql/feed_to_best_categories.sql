-- uses: best_storable_listings
SELECT cat_leaf AS category,
    count(*) AS product_count,
    round(100 * sum(stored_rating) / count(stored_rating)) / 100 AS avg_rating,
    round(100 * sum(discount_percentage) / count(discount_percentage)) / 100 AS avg_discount,
    sum(rating_count)::BIGINT AS total_reviews,
    round(100 * sum(actual_price) / count(actual_price)) / 100 AS avg_actual_price,
    round(100 * sum(discounted_price) / count(discounted_price)) / 100 AS avg_discounted_price
FROM best_storable_listings
GROUP BY ALL
HAVING product_count >= 5
ORDER BY avg_rating DESC, total_reviews DESC, category
LIMIT 10

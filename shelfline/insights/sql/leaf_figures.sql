-- All that the category lists tell about a leaf name.
-- uses: reported_facts
SELECT cat_leaf AS category,
    count(*) AS product_count,
    count(*) FILTER (rating >= 4.5) AS high_rated_products,
    round(10000 * high_rated_products / product_count) / 100 AS pct_high_rated,
    sum(rating_count)::BIGINT AS total_reviews,
    round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
    round(100 * sum(discount_percentage) / count(discount_percentage)) / 100 AS avg_discount,
    round(100 * sum(rating_count) / count(rating_count)) / 100 AS avg_reviews,
    round(100 * sum(actual_price) / count(actual_price)) / 100 AS avg_actual_price,
    round(100 * sum(discounted_price) / count(discounted_price)) / 100 AS avg_discounted_price
FROM reported_facts
GROUP BY cat_leaf

-- uses: reported_facts
SELECT cat_depth,
    count(*) AS product_count,
    round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
    round(100 * sum(rating_count) / count(rating_count)) / 100 AS avg_reviews
FROM reported_facts
GROUP BY cat_depth

-- uses: newest_facts
WITH weighted AS (
    SELECT product_id, category_key,
        round(100 * sum(rating) OVER category / count(*) OVER category) AS mean_hundredths,
        round(100 * ((100 * rating)::BIGINT * rating_count + 100 * mean_hundredths) / (rating_count + 100.0))
            / 10000 AS weighted_rating
    FROM newest_facts
    WHERE rating > 0 AND rating_count > 0
    WINDOW category AS (PARTITION BY category_key)
)
SELECT product_id, category_key, mean_hundredths / 100 AS category_mean, weighted_rating,
    rank() OVER (PARTITION BY category_key ORDER BY weighted_rating DESC) AS category_rank,
    rank() OVER (ORDER BY weighted_rating DESC) AS overall_rank
FROM weighted

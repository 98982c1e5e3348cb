-- uses: observations
WITH counted AS (SELECT * FROM observations WHERE rating_count IS NOT NULL),
gains AS (
    SELECT later.product_id, later.category_key,
        later.rating_count::BIGINT - earlier.rating_count AS reviews_gained,
        (later.ingestion_date - earlier.ingestion_date)::INT AS days,
        round(10000 * reviews_gained / days) / 10000 AS reviews_per_day
    FROM counted later
    ASOF JOIN counted earlier
        ON later.product_id = earlier.product_id AND later.ingestion_date - 28 >= earlier.ingestion_date
    WHERE later.run = (SELECT max(run) FROM observations)
)
SELECT cat_l1,
    row_number() OVER (PARTITION BY cat_l1 ORDER BY reviews_per_day DESC, product_id)::INT AS position,
    product_id, reviews_gained, days, reviews_per_day
FROM gains JOIN dim_category USING (category_key)
WHERE reviews_gained > 0
QUALIFY position <= 10

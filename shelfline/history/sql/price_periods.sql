-- uses: observations
WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_id ORDER BY run)
            - row_number() OVER (PARTITION BY product_id, discounted_price, actual_price ORDER BY run) AS island
    FROM observations
)
SELECT product_id,
    min(ingestion_date) AS valid_from,
    lead(min(ingestion_date)) OVER (PARTITION BY product_id ORDER BY min(run)) AS valid_to,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    count(*) AS observations
FROM islands
GROUP BY product_id, discounted_price, actual_price, island

-- uses: observations
WITH kept AS (SELECT * FROM observations WHERE discounted_price > 0 AND actual_price > 0)
SELECT this.product_id, this.ingestion_date,
    this.discounted_price::DOUBLE AS discounted_price,
    this.actual_price::DOUBLE AS actual_price,
    this.discount_percentage::DOUBLE AS discount_percentage,
    min(past.discounted_price)::DOUBLE AS prior_low_price,
    max(past.actual_price)::DOUBLE AS prior_high_list_price
FROM kept this
JOIN kept past ON this.product_id = past.product_id AND this.ingestion_date - past.ingestion_date BETWEEN 1 AND 30
WHERE this.discount_percentage > 50
GROUP BY ALL
HAVING bool_and(this.actual_price > past.actual_price) AND bool_or(this.discounted_price >= past.discounted_price)

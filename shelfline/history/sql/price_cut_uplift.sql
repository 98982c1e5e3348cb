-- uses: observations, segment_ranges
WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run) AS step
    FROM observations ASOF JOIN segment_ranges ON discounted_price >= lowest_price
    WHERE discounted_price > 0 AND rating_count IS NOT NULL
)
SELECT a.price_segment,
    CASE
        WHEN b.discounted_price <= 0.9 * a.discounted_price THEN 'cut'
        WHEN b.discounted_price >= 1.1 * a.discounted_price THEN 'rise'
        ELSE 'steady'
    END AS price_move,
    count(*) AS cases,
    sum(b.rating_count::BIGINT - a.rating_count) / sum(b.ingestion_date - a.ingestion_date) AS rate_before,
    sum(c.rating_count::BIGINT - b.rating_count) / sum(c.ingestion_date - b.ingestion_date) AS rate_after
FROM kept a
JOIN kept b ON b.product_id = a.product_id AND b.step = a.step + 1
JOIN kept c ON c.product_id = a.product_id AND c.step = a.step + 2
GROUP BY ALL

-- uses: parsed_listings
WITH originals AS (SELECT * EXCLUDE (src_order), min(src_order) AS src_order FROM raw_listings GROUP BY ALL),
windowed AS (
    SELECT *,
        time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(scraped_at)))
            - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM parsed_listings SEMI JOIN originals USING (src_order)
    WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL AND cat_depth > 0
)
SELECT window_start, levels[1] AS cat_l1,
    count(*) AS listings,
    count(DISTINCT product_id) AS products,
    round(100 * sum(discounted_price) / count(discounted_price)) / 100 AS avg_selling_price,
    round(100 * sum(discount_percentage) / count(discount_percentage)) / 100 AS avg_discount
FROM windowed
GROUP BY ALL

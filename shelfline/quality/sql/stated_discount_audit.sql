-- uses: parsed_listings
WITH hundredths AS (
    SELECT src_order, product_id,
        100 * discount_percentage AS stated,
        round(1000000 * (actual_price - discounted_price) / (100 * actual_price)) AS implied
    FROM parsed_listings
    WHERE actual_price > 0
)
SELECT src_order, product_id, stated / 100 AS stated_discount, implied / 100 AS implied_discount,
    if(stated > implied, 'overstated', 'understated') AS finding
FROM hundredths
WHERE abs(stated - implied) > 100

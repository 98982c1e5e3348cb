-- uses: newest_facts
WITH priced AS (
    SELECT *, median(cents) OVER category AS median_cents, count(*) OVER category AS products
    FROM (SELECT *, (100 * discounted_price)::DOUBLE AS cents FROM newest_facts)
    JOIN dim_category USING (category_key)
    WHERE cents IS NOT NULL
    WINDOW category AS (PARTITION BY category_key)
)
SELECT product_id, category_path, cents / 100 AS discounted_price, median_cents / 100 AS median_price,
    if(cents > median_cents, 'high', 'low') AS direction
FROM priced
WHERE products >= 5 AND median_cents > 0 AND (cents > 5 * median_cents OR 5 * cents < median_cents)

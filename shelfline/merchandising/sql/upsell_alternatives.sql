-- uses: newest_facts
SELECT p.product_id,
    p.discounted_price::DOUBLE AS discounted_price,
    p.rating::DOUBLE AS rating,
    better.product_id AS upsell_id,
    better.discounted_price::DOUBLE AS upsell_price,
    better.rating::DOUBLE AS upsell_rating
FROM newest_facts p
LEFT JOIN newest_facts better
    ON better.category_key = p.category_key AND better.rating > p.rating AND better.rating_count >= 100
    AND better.discounted_price > p.discounted_price AND better.discounted_price <= 1.5 * p.discounted_price
WHERE p.discounted_price > 0 AND p.rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY upsell_rating DESC, upsell_price, upsell_id) = 1

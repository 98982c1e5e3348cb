-- uses: newest_facts
WITH kept AS (SELECT * FROM newest_facts WHERE discounted_price > 0 AND rating > 0 AND rating_count > 0)
SELECT product_id, category_key,
    discounted_price::DOUBLE AS discounted_price,
    rating::DOUBLE AS rating,
    rating_count
FROM kept p
WHERE NOT EXISTS (
    FROM kept r
    WHERE r.category_key = p.category_key
        AND r.discounted_price <= p.discounted_price AND r.rating >= p.rating AND r.rating_count >= p.rating_count
        AND (r.discounted_price < p.discounted_price OR r.rating > p.rating OR r.rating_count > p.rating_count))

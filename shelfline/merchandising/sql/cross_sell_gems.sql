-- uses: newest_facts, priced_products
SELECT p.product_id,
    row_number() OVER (PARTITION BY p.product_id ORDER BY gem.value_score DESC, gem.product_id)::INT AS position,
    gem.product_id AS gem_id,
    gem.value_score AS value_index
FROM newest_facts p
JOIN dim_category c USING (category_key)
JOIN priced_products gem ON gem.cat_l1 = c.cat_l1 AND gem.category_key != c.category_key
WHERE gem.rating >= 4.5 AND gem.rating_count >= 500 AND gem.discounted_price <= 1000
QUALIFY position <= 3

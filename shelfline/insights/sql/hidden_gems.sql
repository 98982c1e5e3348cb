-- uses: reported_facts
SELECT product_name, reported_facts.cat_leaf AS category,
    rating::DOUBLE AS rating,
    rating_count,
    discounted_price::DOUBLE AS discounted_price,
    discount_percentage::DOUBLE AS discount_percentage,
    value_score AS value_index
FROM reported_facts JOIN dim_product USING (product_id)
WHERE rating >= 4.5 AND rating_count >= 500 AND discounted_price <= 1000
ORDER BY value_score DESC NULLS FIRST, product_id, ingestion_date DESC
LIMIT 15

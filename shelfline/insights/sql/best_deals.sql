-- uses: reported_facts
SELECT product_name, reported_facts.cat_leaf AS category,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    discount_percentage::DOUBLE AS discount_percentage,
    rating::DOUBLE AS rating,
    rating_count,
    value_score
FROM reported_facts JOIN dim_product USING (product_id)
WHERE rating >= 4 AND rating_count >= 100 AND discount_percentage > 50
ORDER BY value_score DESC NULLS FIRST, product_id, ingestion_date DESC
LIMIT 15

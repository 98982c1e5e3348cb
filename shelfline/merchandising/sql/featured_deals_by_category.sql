-- uses: priced_products
SELECT category_key,
    row_number() OVER (PARTITION BY category_key ORDER BY value_score DESC, product_id)::INT AS position,
    category_path, product_id, product_name,
    discounted_price::DOUBLE AS discounted_price,
    discount_percentage::DOUBLE AS discount_percentage,
    value_score
FROM priced_products JOIN dim_product USING (product_id)
WHERE rating >= 4 AND rating_count >= 100 AND discount_percentage > 50
QUALIFY position <= 3

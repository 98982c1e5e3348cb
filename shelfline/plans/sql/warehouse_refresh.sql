-- uses: best_storable_listings, newest_facts
SELECT product_id, product_name, category_path,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    discount_percentage::DOUBLE AS discount_percentage,
    stored_rating::DOUBLE AS rating,
    rating_count,
    DATE '2024-01-31' AS ingestion_date
FROM best_storable_listings
UNION ALL
SELECT product_id, product_name, category_path,
    discounted_price, actual_price, discount_percentage, rating, rating_count, ingestion_date
FROM newest_facts
ANTI JOIN best_storable_listings USING (product_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_category USING (category_key)

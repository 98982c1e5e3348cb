-- uses: best_listings, build_dim_category
SELECT product_id, category_key,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    discount_percentage::DOUBLE AS discount_percentage,
    stored_rating::DOUBLE AS rating,
    rating_count,
    DATE '2024-01-31' AS ingestion_date
FROM best_listings JOIN build_dim_category USING (category_path)

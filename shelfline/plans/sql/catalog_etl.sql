-- uses: delivered_listings AS raw_listings, best_listings, build_dim_category
SELECT product_id, product_name, img_link, product_link, category_key, category_path, c.cat_leaf, c.cat_depth,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    discount_percentage::DOUBLE AS discount_percentage,
    stored_rating::DOUBLE AS rating,
    rating_count,
    DATE '2024-01-31' AS ingestion_date
FROM best_listings JOIN build_dim_category c USING (category_path)

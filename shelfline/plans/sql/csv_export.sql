SELECT nullif(product_id, '') AS product_id,
    nullif(product_name, '') AS product_name,
    nullif(img_link, '') AS img_link,
    nullif(product_link, '') AS product_link,
    category_key,
    nullif(category_path, '') AS category_path,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    discount_percentage::DOUBLE AS discount_percentage,
    rating::DOUBLE AS rating,
    rating_count,
    ingestion_date,
    (SELECT count(*) FROM bridge_product_category b WHERE b.product_id = f.product_id) AS bridge_rows
FROM fact_product_snapshot f
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_category USING (category_key)

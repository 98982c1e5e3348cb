SELECT product_id, product_name, rating_count,
    rating::DOUBLE AS rating,
    discounted_price::DOUBLE AS discounted_price
FROM fact_product_snapshot JOIN dim_product USING (product_id)
ORDER BY rating_count DESC NULLS FIRST, product_id, ingestion_date DESC
LIMIT 10

-- uses: latest_observations
SELECT product_id, category_key,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    discount_percentage::DOUBLE AS discount_percentage,
    rating::DOUBLE AS rating,
    rating_count,
    ingestion_date
FROM latest_observations

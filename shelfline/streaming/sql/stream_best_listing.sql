-- uses: best_listings
SELECT product_id, src_order, product_name, category_path,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    discount_percentage::DOUBLE AS discount_percentage,
    stored_rating::DOUBLE AS rating,
    rating_count,
    listings
FROM best_listings

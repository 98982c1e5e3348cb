-- uses: screened_listings
SELECT product_id, scrape_date AS ingestion_date, src_order, category_path,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    discount_percentage::DOUBLE AS discount_percentage,
    stored_rating::DOUBLE AS rating,
    rating_count
FROM screened_listings s
WHERE accepted AND scraped_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, scrape_date ORDER BY rating_count DESC, s.rating DESC, src_order) = 1

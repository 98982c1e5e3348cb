-- uses: delivered_listings AS raw_listings, screened_listings
WITH headers AS (
    SELECT file_id, list_has_all(fields, [
        'product_id', 'product_name', 'category', 'discounted_price', 'actual_price', 'discount_percentage',
        'rating', 'rating_count', 'img_link', 'product_link']) AS complete
    FROM delivered_records
    WHERE record_no = 0
),
verdicts AS (
    SELECT file_id, file_name, count(src_order) AS records,
        CASE
            WHEN complete IS NOT TRUE THEN 'header'
            WHEN bool_or(unreadable) THEN 'parse'
            WHEN bool_or(bad_price) THEN 'price_order'
            WHEN bool_or(bad_rating) THEN 'rating_range'
            WHEN max(cat_depth) > 7 THEN 'depth'
            WHEN min(cat_depth) = 0 THEN 'path'
        END AS failed_check
    FROM listing_files
    LEFT JOIN headers USING (file_id)
    LEFT JOIN screened_listings ON src_order.file_id = file_id
    GROUP BY file_id, file_name, complete
)
SELECT file_id, file_name, records, failed_check IS NULL AS passed, failed_check FROM verdicts

-- uses: delivered_listings AS raw_listings, screened_listings, newest_facts
WITH taken AS (
    SELECT s.*, make_timestamp(epoch_us(delivered_at))::DATE AS day
    FROM screened_listings s JOIN listing_files f ON f.file_id = s.src_order.file_id
    WHERE accepted AND levels_fit AND length(product_id) <= 50
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY rating_count DESC, rating DESC, src_order) = 1
),
categories AS (
    SELECT category_key, category_path FROM dim_category
    UNION ALL
    SELECT (SELECT coalesce(max(category_key), 0) FROM dim_category)
            + row_number() OVER (ORDER BY min((day, product_id))),
        category_path
    FROM taken ANTI JOIN dim_category USING (category_path)
    GROUP BY category_path
),
pairs AS (
    SELECT product_id, category_key FROM bridge_product_category
    UNION
    SELECT product_id, category_key FROM taken JOIN categories USING (category_path)
),
facts AS (
    SELECT product_id, product_name, category_key, discounted_price, actual_price, discount_percentage,
        stored_rating AS rating, rating_count, day AS ingestion_date
    FROM taken JOIN categories USING (category_path)
    QUALIFY day = max(day) OVER (PARTITION BY product_id)
    UNION ALL BY NAME
    SELECT f.*, product_name
    FROM newest_facts f ANTI JOIN taken USING (product_id) LEFT JOIN dim_product USING (product_id)
)
SELECT product_id, product_name, category_key, category_path,
    COLUMNS('^(.*_price|discount_percentage|rating)$')::DOUBLE,
    rating_count,
    ingestion_date,
    (SELECT count(*) FROM pairs WHERE pairs.product_id = facts.product_id) AS bridge_pairs
FROM facts LEFT JOIN categories USING (category_key)

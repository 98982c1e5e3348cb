-- uses: warehouse_load
WITH loaded AS (SELECT * FROM warehouse_load WHERE outcome = 'loaded'),
shelves AS (
    SELECT line_no,
        try_cast(category_key AS INT) AS export_key,
        list_filter([cat_l1, cat_l2, cat_l3, cat_l4, cat_l5, cat_l6, cat_l7], lambda l: l IS NOT NULL) AS levels,
        if(category_path = array_to_string(levels, '|') || '|' || levels[-1], array_to_string(levels, '|'), category_path)
            AS path
    FROM export_category
    WHERE line_no IN (SELECT line_no FROM loaded WHERE table_name = 'export_category')
),
categories AS (
    SELECT category_key, category_path FROM dim_category
    UNION ALL
    SELECT (SELECT coalesce(max(category_key), 0) FROM dim_category) + row_number() OVER (ORDER BY min(line_no)), path
    FROM shelves ANTI JOIN dim_category ON path = category_path
    GROUP BY path
),
keys AS (SELECT export_key, category_key FROM shelves JOIN categories ON path = category_path),
names AS (
    SELECT product_id, product_name FROM dim_product
    UNION ALL
    SELECT product_id, product_name
    FROM export_product ANTI JOIN dim_product USING (product_id)
    WHERE line_no IN (SELECT line_no FROM loaded WHERE table_name = 'export_product')
),
pairs AS (
    SELECT product_id, category_key FROM bridge_product_category
    UNION
    SELECT product_id, keys.category_key
    FROM export_bridge e JOIN keys ON export_key = try_cast(e.category_key AS INT)
    WHERE line_no IN (SELECT line_no FROM loaded WHERE table_name = 'export_bridge')
),
facts AS (
    SELECT * FROM fact_product_snapshot
    UNION ALL BY NAME
    SELECT line_no, product_id, keys.*,
        try_cast(discounted_price AS DECIMAL(10, 2)) AS discounted_price,
        try_cast(actual_price AS DECIMAL(10, 2)) AS actual_price,
        try_cast(discount_percentage AS DECIMAL(5, 2)) AS discount_percentage,
        try_cast(rating AS DECIMAL(5, 2)) AS rating,
        try_cast(rating_count AS INT) AS rating_count,
        try_cast(ingestion_date AS DATE) AS ingestion_date
    FROM export_fact e JOIN keys ON export_key = try_cast(e.category_key AS INT)
    WHERE line_no IN (SELECT line_no FROM loaded WHERE table_name = 'export_fact')
)
SELECT product_id, product_name, category_key, export_key, category_path,
    COLUMNS('^(.*_price|discount_percentage|rating)$')::DOUBLE,
    rating_count,
    ingestion_date,
    (SELECT count(*) FROM pairs WHERE pairs.product_id = facts.product_id) AS bridge_pairs
FROM facts LEFT JOIN names USING (product_id) LEFT JOIN categories USING (category_key)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC, line_no DESC NULLS FIRST) = 1

-- uses: newest_facts
WITH depths AS (
    SELECT category_key, string_split(category_path, '|') AS pieces, generate_subscripts(pieces, 1) AS depth
    FROM dim_category
),
members AS (
    SELECT DISTINCT array_to_string(pieces[:depth], '|') AS node_path, depth::INT AS node_depth, product_id
    FROM depths LEFT JOIN bridge_product_category USING (category_key)
)
SELECT node_path, node_depth,
    count(product_id) AS products,
    count(ingestion_date) AS active_products,
    coalesce(sum(rating_count), 0)::BIGINT AS total_reviews,
    round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
FROM members LEFT JOIN newest_facts USING (product_id)
GROUP BY ALL

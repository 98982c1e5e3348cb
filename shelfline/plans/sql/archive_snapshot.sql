WITH candidates AS (
    SELECT DISTINCT *, 'archive' AS source FROM snapshot_history
    UNION ALL
    SELECT DISTINCT *, NULL, 'current' FROM fact_product_snapshot
)
SELECT product_id, ingestion_date, category_key,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    discount_percentage::DOUBLE AS discount_percentage,
    rating::DOUBLE AS rating,
    rating_count,
    source,
    count(*) OVER (PARTITION BY product_id, ingestion_date) - 1 AS superseded
FROM candidates
QUALIFY row_number() OVER (PARTITION BY product_id, ingestion_date ORDER BY loaded_at DESC NULLS FIRST) = 1

-- uses: screened_listings, best_listings
SELECT 'raw_listings' AS table_name, count(*) AS row_count, 12 AS column_count FROM raw_listings
UNION ALL SELECT 'rejected', count(*), NULL FROM screened_listings WHERE NOT accepted
UNION ALL SELECT 'duplicates', coalesce(sum(listings - 1), 0)::BIGINT, NULL FROM best_listings
UNION ALL SELECT 'dim_product', count(*), 5 FROM best_listings
UNION ALL SELECT 'dim_category', count(DISTINCT category_path), 11 FROM best_listings
UNION ALL SELECT 'bridge_product_category', count(*), 2 FROM best_listings
UNION ALL SELECT 'fact_product_snapshot', count(*), 8 FROM best_listings

-- Each product's newest fact row, once.
SELECT * FROM fact_product_snapshot
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1

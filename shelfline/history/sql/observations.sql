-- The last load of each product and date, with the number of its run.
SELECT *, dense_rank() OVER (ORDER BY ingestion_date) AS run
FROM snapshot_history
QUALIFY row_number() OVER (PARTITION BY product_id, ingestion_date ORDER BY loaded_at DESC) = 1

WITH missing AS (
    SELECT count(*) AS row_count,
        count(CASE WHEN regexp_full_match(coalesce(COLUMNS(*)::VARCHAR, ''), '[\pZ\t-\r\x85]*|NA|N/A|null|nan')
            THEN 1 END) AS "\0"
    FROM raw_listings
)
SELECT column_name,
    CASE column_name WHEN 'src_order' THEN 'bigint' WHEN 'scraped_at' THEN 'timestamp' ELSE 'string' END
        AS data_type,
    row_count,
    missing_count,
    round(10000 * (row_count - missing_count) / nullif(row_count, 0)) / 100 AS pct_complete
FROM missing UNPIVOT (missing_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))

-- uses: exported_lines, exported_keys
WITH duplicates AS (
    SELECT table_name, line_no
    FROM exported_keys
    WHERE NOT incomplete AND NOT mistyped
    QUALIFY row_number() OVER (PARTITION BY constraint_name, key_value ORDER BY line_no) > 1
),
judged AS (
    SELECT *,
        CASE
            WHEN incomplete THEN 'not_null'
            WHEN mistyped THEN 'type'
            WHEN (table_name, line_no) IN (SELECT (table_name, line_no) FROM duplicates) THEN 'duplicate'
        END AS flaw
    FROM exported_lines
)
SELECT table_name, line_no,
    CASE
        WHEN flaw IS NOT NULL THEN flaw
        WHEN table_name IN ('export_product', 'export_category') THEN 'loaded'
        WHEN product_id IN (SELECT product_id FROM judged WHERE table_name = 'export_product' AND flaw IS NULL)
            AND category_key IN (
                SELECT category_key FROM judged WHERE table_name = 'export_category' AND flaw IS NULL)
            THEN 'loaded'
        ELSE 'orphan'
    END AS outcome
FROM judged

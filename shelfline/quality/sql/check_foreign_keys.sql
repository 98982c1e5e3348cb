-- uses: exported_values
SELECT table_name, line_no, column_name, value
FROM exported_values child
WHERE table_name IN ('export_bridge', 'export_fact')
    AND column_name IN ('product_id', 'category_key')
    AND value IS NOT NULL
    AND NOT EXISTS (
        FROM exported_values parent
        WHERE parent.table_name IN ('export_product', 'export_category')
            AND parent.column_name = child.column_name
            AND parent.comparable = child.comparable)

-- The value of every unique key on every exported line.
-- uses: exported_lines
SELECT *, 'pk_product' AS constraint_name, product_id AS key_value
FROM exported_lines WHERE table_name = 'export_product'
UNION ALL
SELECT *, 'pk_category', category_key FROM exported_lines WHERE table_name = 'export_category'
UNION ALL
SELECT *, 'uq_category_path', category_path FROM exported_lines WHERE table_name = 'export_category'
UNION ALL
SELECT *, 'pk_bridge', product_id || '|' || category_key FROM exported_lines WHERE table_name = 'export_bridge'

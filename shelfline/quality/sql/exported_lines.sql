-- One row per exported line, with its faults and its keys in comparable form.
-- uses: exported_values
SELECT table_name, line_no,
    bool_or(absent) AS incomplete,
    count(problem) > 0 AS mistyped,
    max(comparable) FILTER (column_name = 'product_id') AS product_id,
    max(comparable) FILTER (column_name = 'category_key') AS category_key,
    max(comparable) FILTER (column_name = 'category_path') AS category_path
FROM exported_values
GROUP BY table_name, line_no

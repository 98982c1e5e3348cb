-- One row per value of the four exports, with its target type and what is wrong with it, if anything.
WITH cells AS (
    SELECT 'export_product' AS table_name, *
    FROM export_product UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'export_category', *
    FROM export_category UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'export_bridge', *
    FROM export_bridge UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'export_fact', *
    FROM export_fact UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
)
SELECT *,
    value IS NULL AND column_name IN (
        'product_id', 'product_name', 'category_key', 'category_path', 'cat_depth', 'ingestion_date') AS absent,
    CASE
        WHEN value IS NULL THEN NULL
        WHEN column_name = 'product_id' AND length(value) > 50 THEN 'too_long'
        WHEN starts_with(column_name, 'cat_l') AND length(value) > 255 THEN 'too_long'
        WHEN column_name IN ('category_key', 'cat_depth', 'rating_count') THEN CASE
            WHEN NOT regexp_full_match(value, '-?[0-9]+') THEN 'malformed'
            WHEN try_cast(value AS INT) IS NULL THEN 'out_of_range'
        END
        WHEN column_name IN ('discounted_price', 'actual_price', 'discount_percentage', 'rating') THEN CASE
            WHEN NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN 'malformed'
            WHEN abs(regexp_extract(value, '[0-9]+(\.[0-9]{1,3})?')::DOUBLE)
                >= if(ends_with(column_name, 'price'), 99999999.995, 999.995) THEN 'out_of_range'
        END
        WHEN column_name = 'ingestion_date' AND (
            starts_with(value, '0000') OR strftime(try_cast(value AS DATE), '%Y-%m-%d') IS DISTINCT FROM value
            OR length(value) != 10) THEN 'malformed'
    END AS problem,
    CASE
        WHEN column_name NOT IN ('category_key', 'cat_depth') THEN value
        WHEN problem IS NULL THEN try_cast(value AS INT)::VARCHAR
    END AS comparable
FROM cells

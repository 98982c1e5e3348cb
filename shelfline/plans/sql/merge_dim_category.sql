-- uses: screened_listings
SELECT *, 'kept' AS action FROM dim_category
UNION ALL
SELECT (SELECT coalesce(max(category_key), 0) FROM dim_category) + row_number() OVER (ORDER BY min(src_order)),
    category_path, cat_leaf, cat_depth,
    levels[1], levels[2], levels[3], levels[4], levels[5], levels[6], levels[7],
    'inserted'
FROM screened_listings ANTI JOIN dim_category USING (category_path)
WHERE NOT bad_category AND levels_fit
GROUP BY category_path, cat_leaf, cat_depth, levels

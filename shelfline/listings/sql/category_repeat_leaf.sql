-- uses: parsed_listings
SELECT category_path, cat_depth,
    coalesce(category_path || '|' || cat_leaf, '') AS published_path,
    if(cat_depth = 0, 0, cat_depth + 1) AS published_depth,
    count(*) AS listings
FROM parsed_listings
GROUP BY ALL

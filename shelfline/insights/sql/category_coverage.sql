SELECT count(*) AS total_paths,
    count(*) FILTER (active) AS active_paths,
    count(DISTINCT cat_leaf) AS total_leaves,
    count(DISTINCT cat_leaf) FILTER (active) AS active_leaves
FROM (SELECT *, category_key IN (SELECT category_key FROM fact_product_snapshot) AS active FROM dim_category)

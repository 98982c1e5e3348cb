-- uses: best_storable_listings
SELECT product_id, new.product_name, new.img_link, new.product_link, new.cat_leaf,
    CASE
        WHEN old.product_name IS NULL THEN 'inserted'
        WHEN (new.product_name, new.img_link, new.product_link, new.cat_leaf)
            IS DISTINCT FROM (old.product_name, old.img_link, old.product_link, old.cat_leaf) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM best_storable_listings new LEFT JOIN dim_product old USING (product_id)
UNION ALL
SELECT *, 'kept' FROM dim_product ANTI JOIN best_storable_listings USING (product_id)

WITH products AS (
    SELECT product_id,
        (SELECT count(*) FROM fact_product_snapshot f WHERE f.product_id = p.product_id) AS fact_rows,
        (SELECT count(*) FROM bridge_product_category b WHERE b.product_id = p.product_id) AS bridge_rows,
        product_id IN (
            SELECT product_id
            FROM fact_product_snapshot ANTI JOIN bridge_product_category USING (product_id, category_key)
        ) AS unbridged,
        EXISTS (
            FROM fact_product_snapshot f JOIN dim_category c USING (category_key)
            WHERE f.product_id = p.product_id AND c.cat_leaf IS DISTINCT FROM p.cat_leaf
        ) AS other_leaf
    FROM dim_product p
),
findings AS (
    SELECT *,
        unnest(['no_fact', 'many_facts', 'no_bridge', 'fact_not_bridged', 'leaf_mismatch']) AS finding,
        unnest([fact_rows = 0, fact_rows > 1, bridge_rows = 0, unbridged, other_leaf]) AS applies
    FROM products
)
SELECT product_id, finding, fact_rows, bridge_rows FROM findings WHERE applies

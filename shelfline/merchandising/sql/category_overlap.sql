WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY category_key) AS products
    FROM (SELECT DISTINCT * FROM bridge_product_category) JOIN dim_category USING (category_key)
)
SELECT a.category_key AS key_a, b.category_key AS key_b, a.category_path AS path_a, b.category_path AS path_b,
    count(*) AS shared_products,
    a.products AS products_a,
    b.products AS products_b,
    count(*) / (a.products + b.products - count(*)) AS overlap
FROM links a JOIN links b ON a.product_id = b.product_id AND a.category_key < b.category_key
GROUP BY key_a, key_b, path_a, path_b, products_a, products_b

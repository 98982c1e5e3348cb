SELECT category_path, count(*) AS total_products
FROM bridge_product_category JOIN dim_category USING (category_key)
GROUP BY ALL
ORDER BY total_products DESC, category_path
LIMIT 10

-- uses: parsed_listings
SELECT product_id,
    count(*) AS copies,
    count(DISTINCT product_name) AS distinct_names,
    count(DISTINCT nullif(category_path, '')) AS distinct_paths,
    count(DISTINCT discounted_price) AS distinct_prices,
    min(src_order) AS first_src_order
FROM parsed_listings
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING copies > 1

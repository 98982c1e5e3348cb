-- uses: screened_listings, best_listings
SELECT product_id, s.category_path,
    count(*) AS listings,
    bool_or(s.src_order = b.src_order) AS is_primary,
    1 / count(*) OVER (PARTITION BY product_id) AS weight
FROM screened_listings s JOIN best_listings b USING (product_id)
WHERE s.accepted
GROUP BY product_id, s.category_path

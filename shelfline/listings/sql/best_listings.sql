-- The best accepted listing of each product.
-- uses: screened_listings
SELECT *, count(*) OVER (PARTITION BY product_id) AS listings
FROM screened_listings
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY rating_count DESC, rating DESC, src_order) = 1

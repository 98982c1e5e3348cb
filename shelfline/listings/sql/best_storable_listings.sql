-- The best listing of each product among the accepted ones that also fit the warehouse's lengths.
-- uses: screened_listings
SELECT *
FROM screened_listings
WHERE accepted AND levels_fit AND length(product_id) <= 50
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY rating_count DESC, rating DESC, src_order) = 1

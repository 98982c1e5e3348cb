-- uses: leaf_figures
SELECT category, product_count AS total_products, high_rated_products, pct_high_rated,
    avg_rating, avg_discount, avg_reviews
FROM leaf_figures
WHERE product_count >= 5
ORDER BY pct_high_rated DESC, avg_rating DESC NULLS FIRST, category NULLS LAST
LIMIT 10

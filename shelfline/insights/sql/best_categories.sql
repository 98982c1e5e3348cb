-- uses: leaf_figures
SELECT category, product_count, avg_rating, avg_discount, total_reviews, avg_actual_price, avg_discounted_price
FROM leaf_figures
WHERE product_count >= 5
ORDER BY avg_rating DESC NULLS FIRST, total_reviews DESC NULLS FIRST, category NULLS LAST
LIMIT 10

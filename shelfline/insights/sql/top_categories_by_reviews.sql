-- uses: leaf_figures
SELECT category, coalesce(total_reviews, 0) AS total_reviews
FROM leaf_figures
ORDER BY 2 DESC, category NULLS LAST
LIMIT 10

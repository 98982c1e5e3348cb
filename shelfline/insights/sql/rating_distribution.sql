-- uses: reported_facts
SELECT cat_leaf, rating_bucket, count(*) AS product_count
FROM reported_facts
GROUP BY cat_leaf, rating_bucket
ORDER BY lower(cat_leaf) NULLS LAST, cat_leaf, rating_bucket NULLS LAST
LIMIT 20

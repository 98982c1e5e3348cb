-- uses: best_listings, newest_facts
WITH standards AS (
    SELECT category_path,
        count(*) AS peers,
        if(peers >= 5, median((100 * rating)::DOUBLE) / 100, NULL) AS peer_rating,
        if(peers >= 5, median((100 * discounted_price)::DOUBLE) / 100, NULL) AS peer_price
    FROM newest_facts JOIN dim_category USING (category_key)
    WHERE rating > 0 AND discounted_price > 0
    GROUP BY category_path
)
SELECT product_id, category_path, rating,
    discounted_price::DOUBLE AS discounted_price,
    coalesce(peers, 0) AS peers,
    peer_rating,
    peer_price,
    CASE
        WHEN peer_rating IS NULL THEN 'no_benchmark'
        WHEN rating = 0 THEN 'unrated'
        WHEN rating >= peer_rating THEN 'meets'
        ELSE 'below'
    END AS verdict
FROM best_listings ANTI JOIN dim_product USING (product_id) LEFT JOIN standards USING (category_path)

-- uses: best_listings, newest_facts
WITH sides AS (
    SELECT levels[1] AS cat_l1, true AS in_feed, discounted_price, actual_price, discount_percentage, rating, rating_count
    FROM best_listings
    UNION ALL
    SELECT cat_l1, false, discounted_price, actual_price, discount_percentage, rating, rating_count
    FROM newest_facts JOIN dim_category USING (category_key)
    WHERE cat_l1 IS NOT NULL
),
cells AS (
    SELECT * FROM (SELECT cat_l1, in_feed, COLUMNS(* EXCLUDE (cat_l1, in_feed))::DOUBLE FROM sides)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (cat_l1, in_feed))))
),
shares AS (
    SELECT cat_l1, measure,
        count(value) FILTER (in_feed) OVER whole AS feed_values,
        count(value) FILTER (NOT in_feed) OVER whole AS stored_values,
        count(value) FILTER (in_feed) OVER so_far AS feed_so_far,
        count(value) FILTER (NOT in_feed) OVER so_far AS stored_so_far
    FROM cells
    WINDOW whole AS (PARTITION BY cat_l1, measure), so_far AS (PARTITION BY cat_l1, measure ORDER BY value)
)
SELECT cat_l1, measure, feed_values, stored_values,
    max(abs(feed_so_far / nullif(feed_values, 0) - stored_so_far / nullif(stored_values, 0))) AS distance,
    coalesce(distance * distance > 2.65 * (1 / feed_values + 1 / stored_values), true) AS drifted
FROM shares
GROUP BY cat_l1, measure, feed_values, stored_values

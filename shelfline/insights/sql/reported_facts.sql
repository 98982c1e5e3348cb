-- Every fact row that has a category, with the category's columns and the report's derived ones.
-- uses: segment_ranges
SELECT *,
    round(rating)::INT AS rating_bucket,
    round(1000000 * rating::DECIMAL(30, 2) * rating_count / nullif(100 * discounted_price, 0)) / 10000
        AS value_score
FROM fact_product_snapshot
JOIN dim_category USING (category_key)
ASOF JOIN segment_ranges ON coalesce(discounted_price, 1e10) >= lowest_price

-- Each product that has a category and costs something, with its value score.
-- uses: newest_facts
SELECT *,
    round(1000000 * rating::DECIMAL(30, 2) * rating_count / (100 * discounted_price)) / 10000 AS value_score
FROM newest_facts JOIN dim_category USING (category_key)
WHERE discounted_price > 0

-- The platform's key figures for every setting of the dashboard's slicers.
-- uses: reported_facts
SELECT grouping(cat_l1, price_segment, rating_bucket)::INT AS grouping_id, cat_l1, price_segment, rating_bucket,
    count(*) AS total_products,
    count(DISTINCT cat_leaf) AS total_categories,
    round(100 * sum(rating) / count(rating)) / 100 AS platform_avg_rating,
    round(100 * sum(discount_percentage) / count(discount_percentage)) / 100 AS platform_avg_discount,
    sum(rating_count)::BIGINT AS total_reviews,
    round(100 * sum(discounted_price) / count(discounted_price)) / 100 AS avg_selling_price,
    round(10000 * count(*) FILTER (rating >= 4) / nullif(count(*), 0)) / 100 AS pct_high_rated,
    round(10000 * count(*) FILTER (discount_percentage > 50) / nullif(count(*), 0)) / 100
        AS pct_high_discount,
    round(10000 * count(*) FILTER (rating_count > 1000) / nullif(count(*), 0)) / 100 AS pct_popular
FROM reported_facts
GROUP BY CUBE (cat_l1, price_segment, rating_bucket)

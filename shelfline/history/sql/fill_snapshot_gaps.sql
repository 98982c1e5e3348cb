-- uses: observations
WITH spans AS (
    SELECT product_id, unnest(generate_series(min(run), max(run))) AS run FROM observations GROUP BY product_id
)
SELECT spans.product_id, runs.ingestion_date, seen.ingestion_date AS observed_on,
    seen.run < spans.run AS carried,
    category_key,
    discounted_price::DOUBLE AS discounted_price,
    actual_price::DOUBLE AS actual_price,
    discount_percentage::DOUBLE AS discount_percentage,
    rating::DOUBLE AS rating,
    rating_count
FROM spans
JOIN (SELECT DISTINCT run, ingestion_date FROM observations) runs ON runs.run = spans.run
ASOF JOIN observations seen ON spans.product_id = seen.product_id AND spans.run >= seen.run

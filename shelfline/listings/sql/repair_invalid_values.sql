-- uses: parsed_listings
WITH repaired AS (
    SELECT *,
        if(actual_price >= 0, actual_price, discounted_price) AS listed,
        least(if(discounted_price >= 0, discounted_price, actual_price), listed) AS selling,
        CASE
            WHEN discount_percentage BETWEEN 0 AND 100 THEN discount_percentage::DOUBLE
            WHEN listed = 0 THEN 0
            ELSE round(1000000 * (listed - selling) / (100 * listed)) / 100
        END AS discount,
        if(rating BETWEEN 0 AND 5, rating, 0) AS stars
    FROM parsed_listings
    WHERE discounted_price >= 0 OR actual_price >= 0
)
SELECT src_order,
    selling::DOUBLE AS discounted_price,
    listed::DOUBLE AS actual_price,
    discount AS discount_percentage,
    stars AS rating,
    (selling, listed, discount, stars)
        IS DISTINCT FROM (r.discounted_price, r.actual_price, r.discount_percentage, r.rating) AS repaired
FROM repaired r

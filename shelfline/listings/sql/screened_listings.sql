-- Every listing with the rules that it breaks.
-- uses: parsed_listings
SELECT *,
    product_id IS NULL OR product_name IS NULL AS missing_identity,
    NOT coalesce(discounted_price <= actual_price, false) AS bad_price,
    rating NOT BETWEEN 0 AND 5 AS bad_rating,
    cat_depth NOT BETWEEN 1 AND 7 AS bad_category,
    NOT (missing_identity OR unreadable OR bad_price OR bad_rating OR bad_category) AS accepted,
    list_max([length(level) FOR level IN levels]) <= 255 AS levels_fit
FROM parsed_listings

-- One row per listing and gate rule.
-- uses: screened_listings
SELECT src_order,
    unnest(['parse', 'price_order', 'rating_range', 'level_parent', 'depth', 'path']) AS rule,
    unnest([unreadable, bad_price, bad_rating, false, cat_depth > 7, cat_depth = 0]) AS broken
FROM screened_listings

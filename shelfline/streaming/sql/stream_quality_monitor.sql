-- uses: screened_listings
SELECT date_trunc('hour', make_timestamp(epoch_us(scraped_at))) AS hour_start,
    count(*) AS listings,
    count(*) FILTER (s.missing_identity) AS missing_identity,
    count(*) FILTER (s.unreadable) AS unreadable,
    count(*) FILTER (s.bad_price) AS bad_price,
    count(*) FILTER (s.bad_rating) AS bad_rating,
    count(*) FILTER (s.bad_category) AS bad_category,
    count(*) FILTER (NOT accepted) AS failing
FROM screened_listings s
GROUP BY hour_start

-- uses: screened_listings
SELECT * REPLACE (make_timestamp(epoch_us(scraped_at)) AS scraped_at)
FROM raw_listings
WHERE src_order IN (SELECT src_order FROM screened_listings WHERE NOT missing_identity)

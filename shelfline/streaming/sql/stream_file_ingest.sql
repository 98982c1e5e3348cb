-- uses: delivered_listings AS raw_listings, screened_listings
SELECT file_id, copies,
    count(src_order) AS records,
    count(*) FILTER (s.accepted) AS accepted,
    count(*) FILTER (NOT s.accepted) AS rejected
FROM (SELECT min(file_id) AS file_id, count(*) AS copies FROM listing_files GROUP BY csv_text)
LEFT JOIN screened_listings s ON src_order.file_id = file_id
GROUP BY file_id, copies

SELECT bin / 2 AS bin_start, (bin + 1) / 2 AS bin_end, count(stars) AS product_count
FROM range(10) AS bins (bin)
LEFT JOIN (SELECT coalesce(rating, 0) AS stars FROM fact_product_snapshot)
    ON bin = if(stars = 5, 9, floor(2 * stars))
GROUP BY bin

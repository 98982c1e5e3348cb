-- uses: kpi_cube
SELECT * EXCLUDE ("grouping_id", cat_l1, price_segment, rating_bucket) FROM kpi_cube WHERE "grouping_id" = 7

-- uses: kpi_cube
SELECT * FROM kpi_cube WHERE total_products > 0

-- uses: observations
SELECT * FROM observations QUALIFY run = max(run) OVER (PARTITION BY product_id)

-- uses: observations
WITH kept AS (SELECT * FROM observations JOIN dim_category USING (category_key) WHERE discounted_price > 0),
links AS (
    SELECT this.cat_l1, this.run,
        count(*) AS matched, geomean(this.discounted_price / previous.discounted_price) AS mean_ratio
    FROM kept this JOIN kept previous ON this.product_id = previous.product_id AND this.run = previous.run + 1
    GROUP BY ALL
),
grid AS (
    SELECT cat_l1, unnest((SELECT list(DISTINCT {'run': run, 'day': ingestion_date}) FROM observations)) AS slot
    FROM (SELECT DISTINCT cat_l1 FROM kept)
)
SELECT grid.cat_l1, slot.day AS ingestion_date,
    coalesce(matched, 0) AS matched_products,
    coalesce(mean_ratio, 1) AS link,
    100 * product(link) OVER (PARTITION BY grid.cat_l1 ORDER BY slot.run) AS price_index
FROM grid LEFT JOIN links ON grid.cat_l1 IS NOT DISTINCT FROM links.cat_l1 AND slot.run = links.run

-- uses: observations
WITH firsts AS (SELECT *, run = min(run) OVER (PARTITION BY product_id) AS is_first FROM observations),
compared AS (
    SELECT coalesce(this.run, previous.run + 1) AS run, this.is_first,
        this.category_key AS key_now, previous.category_key AS key_before
    FROM firsts this
    FULL JOIN observations previous ON this.product_id = previous.product_id AND this.run = previous.run + 1
)
SELECT ingestion_date,
    count(key_now) AS active,
    count(*) FILTER (is_first) AS added,
    count(key_now) FILTER (key_before IS NOT NULL) AS retained,
    count(*) FILTER (NOT is_first AND key_before IS NULL) AS returned,
    count(*) FILTER (key_now IS NULL) AS dropped,
    count(*) FILTER (key_now != key_before) AS recategorised
FROM compared JOIN (SELECT DISTINCT run, ingestion_date FROM observations) USING (run)
GROUP BY ingestion_date

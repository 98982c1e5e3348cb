WITH RECURSIVE marks AS (
    SELECT product_id, unnest([
        'stem ' || nullif(
            trim(regexp_replace(lower(split_part(product_name, '(', 1)), '[\pZ\t-\r\x85]+', ' ', 'g'), ' '), ''),
        'image ' || nullif(img_link, '')]) AS mark
    FROM dim_product
),
spokes AS (
    SELECT product_id, min(product_id) OVER (PARTITION BY mark) AS hub FROM marks WHERE mark IS NOT NULL
),
links (one, other) AS (SELECT product_id, hub FROM spokes UNION SELECT hub, product_id FROM spokes),
reached (product_id, origin) AS (
    SELECT product_id, product_id FROM dim_product
    UNION
    SELECT other, origin FROM reached JOIN links ON one = product_id WHERE origin < other
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id

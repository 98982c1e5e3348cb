-- The text of every listing, read as values.
WITH present AS (
    SELECT src_order, scraped_at,
        nullif(regexp_replace(
            COLUMNS('^(product_.*|category|.*_price|discount_percentage|rating.*|img_link)$'),
            '^([\pZ\t-\r\x85]*|NA|N/A|null|nan)$', ''), '') AS "\0"
    FROM raw_listings
),
bare AS (
    SELECT *,
        translate(discounted_price, '₹,', '') AS selling_text,
        translate(actual_price, '₹,', '') AS list_text,
        translate(discount_percentage, '%,', '') AS discount_text,
        rating AS rating_text,
        replace(coalesce(rating_count, '0'), ',', '') AS count_text
    FROM present
),
digits AS (
    SELECT *,
        regexp_extract(COLUMNS('(.*)_text'), '^[\pZ\t-\r\x85]*(-?[0-9]+(\.[0-9]+)?)[\pZ\t-\r\x85]*$', 1)
            AS "\1_digits",
        list_filter(
            [regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                FOR piece IN string_split(coalesce(category, ''), '|')],
            lambda piece: piece != '') AS levels
    FROM bare
),
numbers AS (
    SELECT *,
        try_cast(selling_digits AS DECIMAL(10, 2)) AS selling,
        try_cast(list_digits AS DECIMAL(10, 2)) AS listed,
        try_cast(discount_digits AS DECIMAL(5, 2)) AS discount,
        CASE WHEN NOT contains(count_digits, '.') THEN try_cast(count_digits AS INT) END AS reviews
    FROM digits
)
SELECT src_order, scraped_at, product_id, product_name, img_link, product_link,
    selling AS discounted_price,
    listed AS actual_price,
    discount AS discount_percentage,
    coalesce(try_cast(rating_digits AS DOUBLE), 0) AS rating,
    coalesce(try_cast(rating_digits AS DECIMAL(5, 2)), 0) AS stored_rating,
    reviews AS rating_count,
    (numbers.discounted_price IS NOT NULL AND selling IS NULL)
        OR (numbers.actual_price IS NOT NULL AND listed IS NULL)
        OR (numbers.discount_percentage IS NOT NULL AND discount IS NULL)
        OR reviews IS NULL AS unreadable,
    levels,
    coalesce(array_to_string(levels, '|'), '') AS category_path,
    levels[-1] AS cat_leaf,
    len(levels)::INT AS cat_depth,
    make_timestamp(epoch_us(scraped_at))::DATE AS scrape_date
FROM numbers

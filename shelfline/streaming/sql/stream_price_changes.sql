-- uses: parsed_listings
SELECT src_order, product_id,
    make_timestamp(epoch_us(scraped_at)) AS changed_at,
    lag(discounted_price) OVER (PARTITION BY product_id ORDER BY scraped_at, src_order)::DOUBLE AS old_price,
    discounted_price::DOUBLE AS new_price
FROM parsed_listings
WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL AND discounted_price > 0
QUALIFY old_price != new_price

-- uses: listing_verdicts
SELECT src_order, rule, product_id, category,
    discounted_price, actual_price, discount_percentage, rating, rating_count
FROM listing_verdicts JOIN raw_listings USING (src_order)
WHERE broken

-- uses: parsed_listings, newest_facts
SELECT product_id, scrape_date AS alert_date,
    f.discounted_price::DOUBLE AS stored_price,
    min(l.discounted_price)::DOUBLE AS lowest_price,
    make_timestamp(epoch_us(min(scraped_at))) AS first_seen_at
FROM parsed_listings l JOIN newest_facts f USING (product_id)
WHERE scraped_at IS NOT NULL AND l.rating BETWEEN 4 AND 5 AND l.rating_count >= 100
    AND l.discount_percentage > 50 AND l.discounted_price > 0 AND l.discounted_price < f.discounted_price
GROUP BY ALL

-- uses: reported_facts, leaf_figures
SELECT category, product_count, avg_rating, avg_discount, avg_reviews
FROM leaf_figures
WHERE product_count >= 5
    AND avg_rating > (SELECT round(100 * sum(rating) / count(rating)) / 100 FROM reported_facts)
    AND avg_reviews > (SELECT round(100 * sum(rating_count) / count(rating_count)) / 100 FROM reported_facts)
    AND avg_discount > (
        SELECT round(100 * sum(discount_percentage) / count(discount_percentage)) / 100 FROM reported_facts)

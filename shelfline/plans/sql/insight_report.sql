-- uses: platform_overview, best_categories, best_deals, popular_categories, rating_distribution
-- uses: discount_vs_rating, popular_products, hidden_gems, price_segments, quality_categories
SELECT 'platform_overview' AS section, 1 AS position, NULL::VARCHAR AS label, total_products::DOUBLE AS value
FROM platform_overview
UNION ALL
SELECT 'best_categories', row_number() OVER ()::INT, category, avg_rating FROM best_categories
UNION ALL
SELECT 'best_deals', row_number() OVER ()::INT, product_name, value_score FROM best_deals
UNION ALL
SELECT 'popular_categories', row_number() OVER ()::INT, category_path, total_products FROM popular_categories
UNION ALL
SELECT 'rating_distribution', row_number() OVER ()::INT, cat_leaf, product_count FROM rating_distribution
UNION ALL
SELECT 'discount_vs_rating', row_number() OVER ()::INT, discount_range, average_rating FROM discount_vs_rating
UNION ALL
SELECT 'popular_products', row_number() OVER ()::INT, product_name, rating_count FROM popular_products
UNION ALL
SELECT 'hidden_gems', row_number() OVER ()::INT, product_name, value_index FROM hidden_gems
UNION ALL
SELECT 'price_segments', row_number() OVER ()::INT, price_segment, avg_rating FROM price_segments
UNION ALL
SELECT 'quality_categories', row_number() OVER ()::INT, category, pct_high_rated FROM quality_categories

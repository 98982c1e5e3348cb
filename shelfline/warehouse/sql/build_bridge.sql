-- uses: best_listings, build_dim_category
SELECT product_id, category_key FROM best_listings JOIN build_dim_category USING (category_path)

-- uses: best_listings
SELECT product_id, product_name, img_link, product_link, cat_leaf FROM best_listings

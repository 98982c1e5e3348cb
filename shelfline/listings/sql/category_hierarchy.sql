-- uses: parsed_listings
SELECT src_order,
    levels[1] AS cat_l1, levels[2] AS cat_l2, levels[3] AS cat_l3, levels[4] AS cat_l4,
    levels[5] AS cat_l5, levels[6] AS cat_l6, levels[7] AS cat_l7,
    cat_leaf, cat_depth, category_path
FROM parsed_listings

WITH lines AS (
    SELECT line_no,
        [cat_l1, cat_l2, cat_l3, cat_l4, cat_l5, cat_l6, cat_l7] AS levels,
        list_count(levels)::INT AS level_count,
        len(string_split(category_path, '|'))::INT AS path_pieces,
        CASE WHEN regexp_full_match(cat_depth, '-?[0-9]+') THEN try_cast(cat_depth AS INT) END AS depth
    FROM export_category
),
verdicts AS (
    SELECT *,
        unnest(['level_parent', 'depth', 'path_depth']) AS rule,
        unnest([list_count(levels[:level_count]) = level_count, depth = level_count, depth = path_pieces]) AS kept
    FROM lines
)
SELECT line_no, rule, level_count, path_pieces FROM verdicts WHERE kept IS NOT TRUE

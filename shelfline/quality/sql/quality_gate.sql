-- uses: listing_verdicts
WITH rules (rule, rule_order) AS (
    VALUES ('parse', 1), ('price_order', 2), ('rating_range', 3), ('level_parent', 4), ('depth', 5), ('path', 6)
)
SELECT rule, rule_order,
    count(src_order) AS rows_checked,
    count(*) FILTER (broken) AS violations,
    min(src_order) FILTER (broken) AS first_src_order,
    violations = 0 AS passed
FROM rules LEFT JOIN listing_verdicts USING (rule)
GROUP BY rule, rule_order

-- uses: exported_keys
SELECT constraint_name, key_value, count(*) AS copies, min(line_no) AS first_line_no
FROM exported_keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING copies > 1

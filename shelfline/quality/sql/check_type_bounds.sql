-- uses: exported_values
SELECT table_name, line_no, column_name, problem, value FROM exported_values WHERE problem IS NOT NULL

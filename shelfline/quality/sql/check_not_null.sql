-- uses: exported_values
SELECT table_name, line_no, column_name FROM exported_values WHERE absent

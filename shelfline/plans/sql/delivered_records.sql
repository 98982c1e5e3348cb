-- The fields of every record of every delivered file. A file's header is its record 0.
WITH files AS (
    SELECT file_id,
        list_filter(
            regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\n])+'),
            lambda record: record != chr(13)) AS records
    FROM listing_files
),
records AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM files
)
SELECT file_id, record_no,
    [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(regexp_replace(record, '\r$', '') || ',', '(("[^"]*"|[^",])*),', 1)
    ] AS fields
FROM records

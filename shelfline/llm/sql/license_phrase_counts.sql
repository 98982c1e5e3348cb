-- Every document's words, and the places of the three base licence phrases among them.
WITH split AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, place,
        CASE
            WHEN following = ['under', 'the', 'mit', 'license'] THEN 'mit'
            WHEN following = ['apache', 'license', 'version', '2'] THEN 'apache-2'
            WHEN following[:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
        END AS label
    FROM (
        SELECT doc_id, place,
            list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS following
        FROM (SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM split)
    )
    WHERE label IS NOT NULL
)
SELECT doc_id,
    any_value(len(words)) AS n_words,
    count(label) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id

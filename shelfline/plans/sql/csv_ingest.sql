-- uses: delivered_records
WITH bound AS (
    SELECT file_id, r.record_no,
        r.fields[list_position(h.fields, 'product_id')] AS product_id,
        r.fields[list_position(h.fields, 'product_name')] AS product_name,
        r.fields[list_position(h.fields, 'category')] AS category,
        r.fields[list_position(h.fields, 'discounted_price')] AS discounted_price,
        r.fields[list_position(h.fields, 'actual_price')] AS actual_price,
        r.fields[list_position(h.fields, 'discount_percentage')] AS discount_percentage,
        r.fields[list_position(h.fields, 'rating')] AS rating,
        r.fields[list_position(h.fields, 'rating_count')] AS rating_count,
        r.fields[list_position(h.fields, 'img_link')] AS img_link,
        r.fields[list_position(h.fields, 'product_link')] AS product_link
    FROM delivered_records r JOIN delivered_records h USING (file_id)
    WHERE h.record_no = 0 AND r.record_no > 0
)
SELECT file_id, record_no,
    nullif(regexp_replace(
        COLUMNS(* EXCLUDE (file_id, record_no)), '^([\pZ\t-\r\x85]*|NA|N/A|null|nan)$', ''), '') AS "\0"
FROM bound

-- The delivered records in the shape of the feed, so that the feed's definitions apply to them.
-- uses: csv_ingest
SELECT {'file_id': file_id, 'record_no': record_no} AS src_order, NULL::TIMESTAMPTZ AS scraped_at, *
FROM csv_ingest

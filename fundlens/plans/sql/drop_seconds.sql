-- Landing time of each receipt file written to the minute.
SELECT doc_id, strftime(landed_at, '%Y-%m-%d %H:%M') AS landed FROM receipt_files

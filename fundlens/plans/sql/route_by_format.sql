-- Reader of each receipt file: workbooks by their .xlsx extension (any case), text otherwise.
SELECT doc_id, origin, file_name,
       CASE WHEN coalesce(lower(file_name) LIKE '%.xlsx', false) THEN 'sheet' ELSE 'text' END AS reader
FROM receipt_files

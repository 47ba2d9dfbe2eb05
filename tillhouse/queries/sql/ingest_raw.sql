SELECT file_name, record_no, row_number() OVER (ORDER BY file_name, record_no) AS row_id,
    * EXCLUDE (file_name, record_no)
FROM stream_csv_ingest

-- The archived records split into fields. Record 0 is a file's header.
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY record_id) - 1 AS record_no,
    list_transform(
        regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM (
    SELECT *, if(
        record_id = min(record_id) OVER (PARTITION BY file_name),
        regexp_replace(csv_text, '^\x{FEFF}', ''),
        csv_text
    ) AS text
    FROM export_records
)
WHERE trim(text, ' ') <> ''

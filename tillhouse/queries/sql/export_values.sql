-- The data records with their file's headers, and with null for each way to write a missing value.
SELECT file_name, data.record_no, header.fields AS headers,
    len(data.fields) > len(header.fields) AS is_long,
    list_transform(data.fields, lambda field: if(field IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
        '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ), NULL, field)) AS cells
FROM export_fields AS data JOIN export_fields AS header USING (file_name)
WHERE data.record_no > 0 AND header.record_no = 0

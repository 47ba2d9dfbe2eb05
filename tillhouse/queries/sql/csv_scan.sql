SELECT file_name, coalesce(len(any_value(fields)), 0)::INT AS column_count,
    count(cells) AS data_records, count(*) FILTER (is_long) AS long_records,
    coalesce(sum(len(headers) - list_count(cells)) FILTER (NOT is_long), 0)::BIGINT AS null_fields
FROM (SELECT DISTINCT file_name FROM export_records)
LEFT JOIN (SELECT file_name, fields FROM export_fields WHERE record_no = 0) USING (file_name)
LEFT JOIN export_values USING (file_name)
GROUP BY file_name

SELECT * EXCLUDE (headers)
FROM export_purchases
WHERE file_name IN (SELECT file_name FROM export_contract_check WHERE verdict = 'accepted')

SELECT * EXCLUDE (source), customer_id NOT IN (SELECT customer_id FROM customer_rollup) AS is_new
FROM features_by_source
WHERE source = 'combined'

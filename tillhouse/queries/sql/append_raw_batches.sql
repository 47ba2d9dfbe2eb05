SELECT row_id, NULL::BIGINT AS batch_id, * EXCLUDE (row_id) FROM raw_transactions
UNION ALL BY NAME
SELECT * EXCLUDE (exported_at, purchased_at)
FROM feed_rows ANTI JOIN raw_transactions USING (row_id)

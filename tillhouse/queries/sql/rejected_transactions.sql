SELECT row_id, customer_id, coalesce(broken_guard, 'review_rating') AS reason
FROM normalized_purchases ANTI JOIN clean_transactions USING (row_id)
WHERE source = 'history'

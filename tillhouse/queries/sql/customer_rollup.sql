SELECT * EXCLUDE (source, last_purchase_at) FROM customer_totals WHERE source = 'history'

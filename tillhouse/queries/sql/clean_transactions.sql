SELECT * EXCLUDE (source, batch_id, exported_at, purchased_at, broken_guard, given_rating)
FROM kept_purchases
WHERE source = 'history'

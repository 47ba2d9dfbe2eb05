SELECT row_id, customer_id, lag(row_id) OVER in_order AS previous_row_id,
    if(subscription_status, 'subscribed', 'cancelled') AS event
FROM normalized_purchases
WHERE source = 'feed' AND subscription_status IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id ORDER BY row_id)
QUALIFY subscription_status <> lag(subscription_status) OVER in_order

SELECT customer_id, count(*) AS transaction_count, sum(purchase_amount_usd)::BIGINT AS total_spend,
    avg(review_rating) AS avg_rating, count(*) FILTER (promo_code_used) AS promo_used_count,
    count(*) FILTER (discount_applied) AS discount_used_count,
    arg_min(previous_purchases, row_id) AS previous_purchases, max(purchased_at) AS last_purchase_at
FROM normalized_purchases
WHERE source = 'feed'
GROUP BY customer_id

-- The customers of each source of purchases.
SELECT source, customer_id, count(*) AS transaction_count,
    sum(purchase_amount_usd)::BIGINT AS total_spend, avg(purchase_amount_usd) AS avg_spend,
    favg(review_rating) AS avg_rating, count(*) FILTER (promo_code_used) AS promo_used_count,
    count(*) FILTER (discount_applied) AS discount_used_count,
    arg_min(previous_purchases, row_id) AS previous_purchases,
    arg_min(frequency_of_purchases, row_id) AS frequency_of_purchases,
    arg_min(subscription_status, row_id) AS subscription_status,
    coalesce(arg_min(freq_ordinal, row_id) FILTER (frequency_of_purchases IS NOT NULL), 0)
        AS freq_ordinal,
    max(if(purchased_at <= exported_at, purchased_at, exported_at)) AS last_purchase_at
FROM kept_purchases
GROUP BY source, customer_id

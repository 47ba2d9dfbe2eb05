SELECT subscription_status, shipping_type, payment_method, count(*) AS purchases,
    coalesce(sum(purchase_amount_usd), 0)::BIGINT AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY subscription_status) AS purchase_share
FROM described_facts
GROUP BY 1, 2, 3

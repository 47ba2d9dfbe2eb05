SELECT customer_id, customer_sk, clv_proxy, rfm_segment, count(row_id) AS fact_rows,
    coalesce(sum(purchase_amount_usd), 0)::BIGINT AS fact_revenue
FROM dim_customer
JOIN customer_features USING (customer_id)
LEFT JOIN fact_transactions USING (customer_sk)
GROUP BY ALL

SELECT age_group, gender, subscription_status, count(DISTINCT c.customer_sk) AS customers,
    count(DISTINCT f.customer_sk) AS buyers, count(transaction_sk) AS purchases,
    coalesce(sum(purchase_amount_usd), 0)::BIGINT AS revenue,
    revenue / nullif(buyers, 0) AS revenue_per_buyer
FROM aged_customers AS c LEFT JOIN stored_facts AS f USING (customer_sk)
GROUP BY 1, 2, 3

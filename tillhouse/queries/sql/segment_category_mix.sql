SELECT rfm_segment, category, count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
    sum(purchase_amount_usd)::BIGINT AS revenue,
    sum(if(discount_applied OR promo_code_used, purchase_amount_usd, 0))::BIGINT
        AS promoted_revenue,
    purchases / sum(count(*)) OVER (PARTITION BY rfm_segment)
        / (sum(count(*)) OVER (PARTITION BY category) / sum(count(*)) OVER ()) AS lift
FROM clean_transactions
SEMI JOIN fact_transactions USING (row_id)
JOIN customer_features USING (customer_id)
GROUP BY rfm_segment, category

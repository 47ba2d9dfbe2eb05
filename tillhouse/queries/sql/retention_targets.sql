WITH homes AS (
    SELECT customer_id, region
    FROM clean_transactions
    GROUP BY customer_id, region
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, min(row_id)) = 1
)
SELECT region,
    row_number() OVER (PARTITION BY region ORDER BY clv_proxy DESC, customer_id)::INT AS place,
    customer_id, clv_proxy, promo_sensitivity_score, rfm_segment
FROM customer_features JOIN homes USING (customer_id)
WHERE churn_risk_tier = 'High'
QUALIFY place <= 100

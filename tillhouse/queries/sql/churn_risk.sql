SELECT customer_id, amplified, churn_risk_score, churn_risk_tier
FROM scored_customers
WHERE source = 'history'

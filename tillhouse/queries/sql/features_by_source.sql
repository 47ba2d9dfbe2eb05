SELECT scored_customers.* EXCLUDE (amplified, churn_risk_score, unrounded_loyalty), rfm_segment
FROM scored_customers JOIN segmented_customers USING (source, customer_id)

SELECT customer_id, engagement_score, loyalty_score, promo_sensitivity_score, engagement_tier
FROM scored_customers
WHERE source = 'history'

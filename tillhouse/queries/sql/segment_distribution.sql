SELECT engagement_tier, churn_risk_tier, rfm_segment, count(*) AS n,
    rank() OVER (ORDER BY count(*) DESC)::INT AS size_rank
FROM customer_features
GROUP BY 1, 2, 3

SELECT scheme, label, count(*) AS customers, sum(clv_proxy)::BIGINT AS total_clv,
    total_clv / (SELECT nullif(sum(clv_proxy), 0) FROM customer_features) AS clv_share,
    median(clv_proxy) AS median_clv, avg(engagement_score) AS avg_engagement,
    avg(promo_sensitivity_score) AS avg_promo_sensitivity
FROM customer_features UNPIVOT (label FOR scheme IN (
    engagement_tier, churn_risk_tier, frequency_bucket, rfm_segment
))
GROUP BY scheme, label

WITH bounds AS (
    SELECT min(freq_ordinal) AS f0, 100 / nullif(max(freq_ordinal) - f0, 0) AS f,
        min(previous_purchases) AS p0, 100 / nullif(max(previous_purchases) - p0, 0) AS p
    FROM customer_rollup
), newest AS (
    SELECT *, if(subscription_status, 100, 0)::DOUBLE AS sub,
        (SELECT least(greatest(freq_ordinal * f - f0 * f, 0), 100) FROM bounds) AS frequency,
        (SELECT least(greatest(previous_purchases * p - p0 * p, 0), 100) FROM bounds) AS history
    FROM normalized_purchases
    WHERE source = 'feed' AND subscription_status IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)
), scores AS (
    SELECT *,
        round_even((frequency * 0.4 + history * 0.4 + sub * 0.2) * 100, 0) / 100 AS engagement,
        round_even((100 - engagement) * 100, 0) / 100 AS base,
        round_even(least(base * 1.25, 100) * 100, 0) / 100 AS raised,
        if(subscription_status OR freq_ordinal > 1, base, raised) AS risk
    FROM newest
)
SELECT customer_id, row_id, engagement::DECIMAL(5, 2) AS engagement_score,
    if(engagement <= 33, 'Low', if(engagement <= 66, 'Medium', 'High')) AS engagement_tier,
    risk::DECIMAL(5, 2) AS churn_risk_score,
    if(risk <= 33, 'Low', if(risk <= 66, 'Medium', 'High')) AS churn_risk_tier
FROM scores

-- Scores and tiers within each source of purchases.
WITH factors AS (
    SELECT *, if(subscription_status, 100, 0)::DOUBLE AS sub,
        min(freq_ordinal) OVER everyone AS f0,
        100 / nullif(max(freq_ordinal) OVER everyone - f0, 0) AS f,
        min(previous_purchases) OVER everyone AS p0,
        100 / nullif(max(previous_purchases) OVER everyone - p0, 0) AS p,
        min(avg_rating) OVER everyone AS r0,
        100 / nullif(max(avg_rating) OVER everyone - r0, 0) AS r
    FROM customer_totals
    WINDOW everyone AS (PARTITION BY source)
), scores AS (
    SELECT *, coalesce(freq_ordinal * f - f0 * f, 0) AS frequency,
        coalesce(previous_purchases * p - p0 * p, 0) AS history,
        coalesce(avg_rating * r - r0 * r, 0) AS rating,
        round_even((frequency * 0.4 + history * 0.4 + sub * 0.2) * 100, 0) / 100 AS engagement,
        history * 0.6 + sub * 0.2 + rating * 0.2 AS unrounded_loyalty,
        round_even(unrounded_loyalty * 100, 0) / 100 AS loyalty,
        (promo_used_count + discount_used_count) / (2 * transaction_count) * 100 AS offers,
        round_even((100 - engagement) * 100, 0) / 100 AS base,
        NOT subscription_status AND freq_ordinal <= 1 AS amplified,
        if(amplified, round_even(least(base * 1.25, 100) * 100, 0) / 100, base) AS risk
    FROM factors
)
SELECT source, customer_id, total_spend AS clv_proxy,
    engagement::DECIMAL(5, 2) AS engagement_score, loyalty::DECIMAL(5, 2) AS loyalty_score,
    (round_even(offers * 100, 0) / 100)::DECIMAL(5, 2) AS promo_sensitivity_score,
    if(engagement <= 33, 'Low', if(engagement <= 66, 'Medium', 'High')) AS engagement_tier,
    if(risk <= 33, 'Low', if(risk <= 66, 'Medium', 'High')) AS churn_risk_tier,
    CASE frequency_of_purchases WHEN 'Weekly' THEN 'Weekly' WHEN 'Bi-Weekly' THEN 'Frequent'
        WHEN 'Fortnightly' THEN 'Frequent' WHEN 'Monthly' THEN 'Occasional'
        ELSE 'Infrequent' END AS frequency_bucket,
    amplified, risk::DECIMAL(5, 2) AS churn_risk_score, unrounded_loyalty
FROM scores

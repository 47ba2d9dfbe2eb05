WITH later AS (
    SELECT customer_id, sum(purchase_amount_usd) AS usd
    FROM append_raw_batches
    WHERE batch_id IS NOT NULL
    GROUP BY customer_id
)
SELECT scheme, label, count(*) AS customers, count(usd) AS returned,
    returned / customers AS return_rate, coalesce(sum(usd), 0)::BIGINT AS later_spend
FROM customer_features UNPIVOT (label FOR scheme IN (
    engagement_tier, churn_risk_tier, frequency_bucket, rfm_segment
)) LEFT JOIN later USING (customer_id)
GROUP BY scheme, label

-- Quartile scores and segments within each source. The feed has real times and counts.
WITH measures AS (
    SELECT *, if(source = 'feed', epoch_us(last_purchase_at), previous_purchases) AS recency,
        if(source = 'feed', transaction_count, freq_ordinal) AS frequency
    FROM customer_totals
), edges AS (
    SELECT source, count(*) AS n, quantile_cont(recency, [0.25, 0.5, 0.75]) AS recency_edges,
        quantile_cont(total_spend, [0.25, 0.5, 0.75]) AS spend_edges
    FROM measures
    GROUP BY source
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY frequency, customer_id) AS place
    FROM measures JOIN edges USING (source)
), scores AS (
    SELECT *, 1 + len(list_filter(recency_edges, lambda edge: edge < recency))::INT AS r_score,
        1 + len(list_filter([1, 2, 3], lambda k: 4 * (place - 1) > k * (n - 1)))::INT AS f_score,
        1 + len(list_filter(spend_edges, lambda edge: edge < total_spend))::INT AS m_score
    FROM ranked
)
SELECT *, r_score + f_score + m_score AS points,
    CASE WHEN points >= 10 THEN 'Champions'
        WHEN points >= 8 THEN if(subscription_status, 'Loyal Subscribers', 'Loyal')
        WHEN points >= 6 THEN 'Potential Loyalists'
        WHEN points >= 4 AND NOT subscription_status THEN 'At Risk'
        ELSE 'Hibernating' END AS rfm_segment
FROM scores

WITH listed AS (
    SELECT DISTINCT customer_id FROM erasure_requests WHERE customer_id IS NOT NULL
), held AS (
    SELECT 'raw.transactions' AS table_name, customer_id, purchase_amount_usd AS usd
    FROM raw_transactions
    UNION ALL SELECT 'rejected_transactions', customer_id, purchase_amount_usd
    FROM raw_transactions SEMI JOIN rejected_transactions USING (row_id)
    UNION ALL SELECT 'dim_customer', customer_id, 0 FROM dim_customer
    UNION ALL SELECT 'fact_transactions', customer_id, purchase_amount_usd
    FROM fact_transactions JOIN dim_customer USING (customer_sk)
    UNION ALL SELECT 'customer_features', customer_id, clv_proxy FROM customer_features
), entries AS (
    SELECT table_name, listed.customer_id, 1 AS n, usd
    FROM held LEFT JOIN listed ON listed.customer_id = held.customer_id
    UNION ALL
    SELECT unnest(['raw.transactions', 'rejected_transactions', 'dim_customer',
        'fact_transactions', 'customer_features']), customer_id, 0, 0
    FROM (FROM listed UNION ALL SELECT NULL)
)
SELECT table_name, customer_id,
    if(customer_id IS NULL, 0, sum(n))::BIGINT AS removed_rows,
    if(customer_id IS NULL, 0, sum(usd))::BIGINT AS removed_usd,
    if(customer_id IS NULL, sum(n), 0)::BIGINT AS rows_left,
    if(customer_id IS NULL, sum(usd), 0)::BIGINT AS usd_left
FROM entries
GROUP BY table_name, customer_id

SELECT 'fact_transactions' AS table_name, count(*) AS row_count, 0::BIGINT AS null_keys,
    coalesce(sum(purchase_amount_usd), 0)::BIGINT AS amount_usd
FROM fact_transactions
UNION ALL
SELECT 'customer_features', count(*), NULL, coalesce(sum(clv_proxy), 0)::BIGINT
FROM customer_features
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_location', count(*), NULL, NULL FROM dim_location

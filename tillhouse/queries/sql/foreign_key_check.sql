SELECT *
FROM (
    SELECT transaction_sk, 'customer_sk' AS key_column, customer_sk AS missing_key
    FROM stored_facts ANTI JOIN stored_customers USING (customer_sk)
    UNION ALL
    SELECT transaction_sk, 'product_sk', product_sk
    FROM stored_facts ANTI JOIN stored_products USING (product_sk)
    UNION ALL
    SELECT transaction_sk, 'location_sk', location_sk
    FROM stored_facts ANTI JOIN stored_locations USING (location_sk)
    UNION ALL
    SELECT transaction_sk, 'season_sk', season_sk
    FROM stored_facts ANTI JOIN stored_seasons USING (season_sk)
)
WHERE missing_key IS NOT NULL

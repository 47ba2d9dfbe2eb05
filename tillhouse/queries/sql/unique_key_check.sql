WITH key_values (table_name, key_kind, value) AS (
    SELECT 'stored_facts', 'primary', transaction_sk::VARCHAR FROM stored_facts
    UNION ALL SELECT 'stored_customers', 'primary', customer_sk FROM stored_customers
    UNION ALL SELECT 'stored_customers', 'natural', customer_id FROM stored_customers
    UNION ALL SELECT 'stored_products', 'primary', product_sk FROM stored_products
    UNION ALL
    SELECT 'stored_products', 'natural', hex(item_purchased) || ' ' || category FROM stored_products
    UNION ALL SELECT 'stored_locations', 'primary', location_sk FROM stored_locations
    UNION ALL SELECT 'stored_locations', 'natural', state FROM stored_locations
    UNION ALL SELECT 'stored_seasons', 'primary', season_sk FROM stored_seasons
    UNION ALL SELECT 'stored_seasons', 'natural', season_name FROM stored_seasons
)
SELECT table_name, key_kind, count(value) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    sum(copies)::BIGINT - distinct_keys AS surplus_rows, repeated_keys = 0 AS passed
FROM (SELECT *, count(value) AS copies FROM key_values GROUP BY ALL)
GROUP BY table_name, key_kind

SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows,
    null_rows = 0 AS passed
FROM (
    SELECT 'stored_customers', 'customer_id', count(*), count(customer_id) FROM stored_customers
    UNION ALL
    SELECT 'stored_products', 'item_purchased', count(*), count(item_purchased) FROM stored_products
    UNION ALL SELECT 'stored_products', 'category', count(*), count(category) FROM stored_products
    UNION ALL SELECT 'stored_locations', 'state', count(*), count(state) FROM stored_locations
    UNION ALL
    SELECT 'stored_seasons', 'season_name', count(*), count(season_name) FROM stored_seasons
    UNION ALL
    SELECT 'stored_facts', 'purchase_amount_usd', count(*), count(purchase_amount_usd)
    FROM stored_facts
) AS counts(table_name, column_name, total_rows, filled)

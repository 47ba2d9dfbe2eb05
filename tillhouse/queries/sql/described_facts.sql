-- Every stored fact with the columns of the dimension rows that its keys lead to.
WITH locations AS (
    SELECT location_sk, state, coalesce(region, 'Other') AS region
    FROM stored_locations LEFT JOIN state_regions USING (state)
)
SELECT *
FROM stored_facts
LEFT JOIN aged_customers USING (customer_sk)
LEFT JOIN stored_products USING (product_sk)
LEFT JOIN locations USING (location_sk)
LEFT JOIN stored_seasons USING (season_sk)

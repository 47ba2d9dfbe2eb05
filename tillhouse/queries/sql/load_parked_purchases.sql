-- The order in which transaction_sk is given out is open.
WITH purchases AS (
    FROM normalized_purchases WHERE source = 'feed'
), locations AS (
    FROM stored_locations
    UNION ALL
    SELECT row_number() OVER (ORDER BY min(row_id))
        + (SELECT coalesce(max(location_sk), 0) FROM stored_locations), location
    FROM purchases ANTI JOIN stored_locations ON state = location
    WHERE location IS NOT NULL
    GROUP BY location
), keyed AS (
    SELECT row_id, min(customer_sk) AS customer_sk, min(product_sk) AS product_sk,
        min(location_sk) AS location_sk, min(season_sk) AS season_sk, purchase_amount_usd
    FROM purchases
    LEFT JOIN merge_customers USING (customer_id)
    LEFT JOIN merge_products USING (item_purchased, category)
    LEFT JOIN locations ON state = location
    LEFT JOIN stored_seasons ON season_name = season
    GROUP BY row_id, purchase_amount_usd
), judged AS (
    SELECT keyed.*, CASE WHEN outcome = 'loaded' THEN 'streamed'
        WHEN keyed.customer_sk + keyed.product_sk + keyed.location_sk + keyed.season_sk IS NULL
        THEN 'parked' ELSE 'released' END AS outcome
    FROM keyed JOIN stream_fact_load USING (row_id)
)
SELECT row_id,
    if(outcome = 'parked', NULL, row_number() OVER (ORDER BY outcome = 'parked', row_id))
        + (SELECT coalesce(max(transaction_sk), 0) FROM stored_facts) AS transaction_sk,
    * EXCLUDE (row_id)
FROM judged

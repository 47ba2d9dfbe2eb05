-- The order in which transaction_sk is given out is open.
WITH purchases AS (
    FROM kept_purchases WHERE source = 'feed'
), locations AS (
    FROM stored_locations
    UNION ALL
    SELECT row_number() OVER (ORDER BY min(row_id))
        + (SELECT coalesce(max(location_sk), 0) FROM stored_locations), location
    FROM purchases ANTI JOIN stored_locations ON state = location
    GROUP BY location
)
SELECT row_number() OVER (ORDER BY row_id)
        + (SELECT coalesce(max(transaction_sk), 0) FROM stored_facts) AS transaction_sk,
    row_id, min(customer_sk) AS customer_sk, min(product_sk) AS product_sk,
    min(location_sk) AS location_sk, min(season_sk) AS season_sk, purchase_amount_usd,
    printf('%.15g', review_rating)::DECIMAL(3, 1) AS review_rating
FROM purchases
JOIN merge_customers USING (customer_id)
JOIN merge_products USING (item_purchased, category)
JOIN locations ON state = location
JOIN stored_seasons ON season_name = season
GROUP BY row_id, purchase_amount_usd, review_rating

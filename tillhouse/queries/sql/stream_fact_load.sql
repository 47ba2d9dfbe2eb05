SELECT *,
    if(customer_sk + product_sk + location_sk + season_sk IS NULL, 'parked', 'loaded') AS outcome
FROM (
    SELECT row_id, min(customer_sk) AS customer_sk, min(product_sk) AS product_sk,
        min(location_sk) AS location_sk, min(season_sk) AS season_sk, purchase_amount_usd
    FROM normalized_purchases
    LEFT JOIN stored_customers USING (customer_id)
    LEFT JOIN stored_products USING (item_purchased, category)
    LEFT JOIN stored_locations ON state = location
    LEFT JOIN stored_seasons ON season_name = season
    WHERE source = 'feed'
    GROUP BY ALL
)

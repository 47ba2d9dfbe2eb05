-- The order in which transaction_sk is given out is open.
SELECT row_number() OVER (ORDER BY row_id) AS transaction_sk, row_id, customer_sk, product_sk,
    location_sk, list_position(['Winter', 'Spring', 'Summer', 'Fall'], season)::BIGINT AS season_sk,
    purchase_amount_usd, printf('%.15g', review_rating)::DECIMAL(3, 1) AS review_rating,
    size, color, discount_applied, promo_code_used, shipping_type, payment_method
FROM clean_transactions
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (item_purchased, category)
JOIN dim_location ON state = location
WHERE season IN ('Winter', 'Spring', 'Summer', 'Fall')

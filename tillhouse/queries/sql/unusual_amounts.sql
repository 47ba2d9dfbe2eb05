SELECT row_id, customer_id, item_purchased, category, purchase_amount_usd,
    median(purchase_amount_usd) FILTER (purchase_amount_usd > 0)
        OVER (PARTITION BY item_purchased, category) AS usual_amount
FROM clean_transactions
QUALIFY abs(purchase_amount_usd) >= 5 * usual_amount OR abs(purchase_amount_usd) * 5 <= usual_amount

SELECT row_number() OVER (ORDER BY min(row_id)) AS product_sk, item_purchased, category
FROM clean_transactions
GROUP BY item_purchased, category

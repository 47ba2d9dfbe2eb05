SELECT state,
    row_number() OVER (
        PARTITION BY state ORDER BY sum(purchase_amount_usd) DESC, item_purchased, category
    )::INT AS place,
    item_purchased, category, count(*) AS purchases, sum(purchase_amount_usd)::BIGINT AS revenue
FROM described_facts
WHERE purchase_amount_usd IS NOT NULL AND state || item_purchased || category IS NOT NULL
GROUP BY state, item_purchased, category
QUALIFY place <= 5

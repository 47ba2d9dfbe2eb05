WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY item_purchased, category) AS buyers
    FROM (SELECT DISTINCT customer_id, item_purchased, category FROM clean_transactions)
)
SELECT a.item_purchased AS item_a, a.category AS category_a,
    b.item_purchased AS item_b, b.category AS category_b,
    count(*) AS both_customers, count(*) / a.buyers AS confidence,
    confidence / (b.buyers / (SELECT count(DISTINCT customer_id) FROM holdings)) AS lift
FROM holdings AS a JOIN holdings AS b USING (customer_id)
WHERE a.item_purchased <> b.item_purchased OR a.category <> b.category
GROUP BY 1, 2, 3, 4, a.buyers, b.buyers
HAVING count(*) >= 10

WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, category || '/' || item_purchased AS product
    FROM clean_transactions
), owned AS (
    SELECT customer_id, product AS products, product AS last_product, 1 AS set_size FROM holdings
    UNION ALL
    SELECT customer_id, products || '|' || product, product, set_size + 1
    FROM owned JOIN holdings USING (customer_id)
    WHERE product > last_product
    QUALIFY count(*) OVER (PARTITION BY products, product)
        >= (SELECT greatest(10, count(DISTINCT customer_id) * 0.005) FROM holdings)
)
SELECT products, set_size, count(*) AS customers,
    count(*) / (SELECT count(DISTINCT customer_id) FROM holdings) AS support
FROM owned
WHERE set_size > 1
GROUP BY products, set_size

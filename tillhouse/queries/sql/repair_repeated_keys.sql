WITH customers AS (
    SELECT customer_sk, min(customer_sk) OVER (PARTITION BY customer_id) AS c
    FROM stored_customers WHERE customer_id IS NOT NULL
), products AS (
    SELECT product_sk, min(product_sk) OVER (PARTITION BY item_purchased, category) AS p
    FROM stored_products WHERE item_purchased IS NOT NULL AND category IS NOT NULL
), locations AS (
    SELECT location_sk, min(location_sk) OVER (PARTITION BY state) AS l
    FROM stored_locations WHERE state IS NOT NULL
)
SELECT transaction_sk, coalesce(c, f.customer_sk) AS customer_sk,
    coalesce(p, f.product_sk) AS product_sk, coalesce(l, f.location_sk) AS location_sk,
    purchase_amount_usd,
    (c <> f.customer_sk OR p <> f.product_sk OR l <> f.location_sk) IS TRUE AS repointed
FROM stored_facts AS f
LEFT JOIN customers USING (customer_sk)
LEFT JOIN products USING (product_sk)
LEFT JOIN locations USING (location_sk)

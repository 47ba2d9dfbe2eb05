WITH newest AS (
    SELECT *, min(row_id) OVER (PARTITION BY customer_id) AS first_row_id
    FROM normalized_purchases
    WHERE source = 'feed'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)
), known AS (
    SELECT customer_sk, customer_id, coalesce(n.age, s.age) AS age,
        coalesce(n.gender, s.gender) AS gender,
        coalesce(n.subscription_status, s.subscription_status) AS subscription_status,
        coalesce(n.previous_purchases, s.previous_purchases) AS previous_purchases,
        coalesce(n.frequency_of_purchases, s.frequency_of_purchases) AS frequency_of_purchases
    FROM stored_customers AS s LEFT JOIN newest AS n USING (customer_id)
)
SELECT *, 'updated' AS outcome FROM (FROM known EXCEPT FROM stored_customers)
UNION ALL
SELECT *, 'unchanged' FROM (FROM known INTERSECT FROM stored_customers)
UNION ALL
SELECT row_number() OVER (ORDER BY first_row_id)
        + (SELECT coalesce(max(customer_sk), 0) FROM stored_customers),
    customer_id, age, gender, subscription_status, previous_purchases, frequency_of_purchases,
    'inserted'
FROM newest ANTI JOIN stored_customers USING (customer_id)

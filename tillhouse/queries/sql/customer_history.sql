WITH filled AS (
    SELECT customer_id, row_id, subscription_status,
        last_value(frequency_of_purchases IGNORE NULLS)
            OVER (PARTITION BY customer_id ORDER BY row_id) AS frequency
    FROM clean_transactions
), marked AS (
    SELECT *, subscription_status IS DISTINCT FROM lag(subscription_status) OVER in_order
        OR frequency IS DISTINCT FROM lag(frequency) OVER in_order AS starts
    FROM filled
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY row_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY row_id) AS version_no
    FROM marked
)
SELECT customer_id, version_no, subscription_status, frequency AS frequency_of_purchases,
    min(row_id) AS from_row_id,
    lead(min(row_id)) OVER (PARTITION BY customer_id ORDER BY version_no) AS to_row_id,
    count(*) AS purchases
FROM numbered
GROUP BY 1, 2, 3, 4

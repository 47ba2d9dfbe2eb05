SELECT first_row_id, last_row_id, customer_id, copies,
    purchase_amount_usd * (copies - 1) AS surplus_usd
FROM (
    SELECT * EXCLUDE (row_id), min(row_id) AS first_row_id, max(row_id) AS last_row_id,
        count(*) AS copies
    FROM clean_transactions
    GROUP BY ALL
)
WHERE copies > 1

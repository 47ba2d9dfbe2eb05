SELECT column_name, unknown_value, count(*) AS purchases,
    count(DISTINCT customer_id) AS customers, sum(purchase_amount_usd)::BIGINT AS amount_usd,
    min(row_id) AS first_row_id
FROM (
    SELECT 'location' AS column_name, location AS unknown_value, *
    FROM clean_transactions WHERE region = 'Other'
    UNION ALL
    SELECT 'frequency_of_purchases', frequency_of_purchases, * FROM clean_transactions
    WHERE freq_ordinal = 0 AND frequency_of_purchases IS DISTINCT FROM 'Annually'
    UNION ALL
    SELECT 'season', season, * FROM clean_transactions
    WHERE season IS NULL OR season NOT IN ('Winter', 'Spring', 'Summer', 'Fall')
)
GROUP BY ALL

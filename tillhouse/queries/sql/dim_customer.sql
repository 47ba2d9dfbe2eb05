SELECT row_number() OVER (ORDER BY row_id) AS customer_sk, customer_id, age, age_group, gender,
    subscription_status, previous_purchases, frequency_of_purchases, freq_ordinal
FROM clean_transactions
WHERE row_id IN (SELECT min(row_id) FROM clean_transactions GROUP BY customer_id)

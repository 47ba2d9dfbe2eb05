WITH attributes AS (
    SELECT customer_id, row_id, gender, if(age IS NULL, NULL, age_group) AS age_group,
        subscription_status::VARCHAR AS subscription_status, frequency_of_purchases
    FROM clean_transactions
), stated AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, attribute, value) AS times
    FROM attributes UNPIVOT (value FOR attribute IN (
        gender, age_group, subscription_status, frequency_of_purchases
    ))
)
SELECT customer_id, attribute, count(DISTINCT value) AS distinct_values,
    arg_min(value, row_id) AS earliest_value, arg_max(value, row_id) AS latest_value,
    first(value ORDER BY times DESC, row_id) AS commonest_value
FROM stated
GROUP BY ALL
HAVING distinct_values > 1

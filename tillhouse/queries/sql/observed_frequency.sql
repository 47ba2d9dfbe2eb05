WITH visits AS (
    SELECT customer_id, count(DISTINCT day) - 1 AS returns,
        (SELECT max(day) FROM dated_purchases) - min(day) AS observed,
        CASE arg_min(frequency_of_purchases, row_id) WHEN 'Weekly' THEN 7 WHEN 'Bi-Weekly' THEN 14
            WHEN 'Fortnightly' THEN 14 WHEN 'Monthly' THEN 30 WHEN 'Every 3 Months' THEN 91
            WHEN 'Quarterly' THEN 91 WHEN 'Annually' THEN 365 END AS stated_interval_days
    FROM dated_purchases
    GROUP BY customer_id
)
SELECT frequency_bucket, stated_interval_days, count(*) AS customers,
    avg((returns = 0)::INT) AS never_returned_share, sum(returns)::BIGINT AS return_visits,
    sum(observed)::BIGINT AS days_observed,
    return_visits / nullif(days_observed, 0) AS visits_per_day,
    days_observed / nullif(return_visits, 0) AS observed_interval_days
FROM visits JOIN scored_customers USING (customer_id)
WHERE source = 'feed'
GROUP BY frequency_bucket, stated_interval_days

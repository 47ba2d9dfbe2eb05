WITH weeks AS (
    SELECT *, date_trunc('week', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM dated_purchases
), sizes AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT customer_id) AS customers, sum(purchase_amount_usd)::BIGINT AS revenue,
    customers / cohort_size AS retention
FROM weeks JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size

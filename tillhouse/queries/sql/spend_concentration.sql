WITH ranked AS (
    SELECT customer_id, total_spend, row_number() OVER by_spend AS spend_rank,
        sum(greatest(total_spend, 0)) OVER by_spend::BIGINT AS cumulative_spend,
        sum(greatest(total_spend, 0)) OVER () AS total,
        cumulative_spend - greatest(total_spend, 0) AS earlier
    FROM customer_rollup
    WINDOW by_spend AS (ORDER BY total_spend DESC, customer_id)
)
SELECT * EXCLUDE (total, earlier), cumulative_spend / nullif(total, 0) AS cumulative_share,
    if(earlier * 100 < total * 80, 'A', if(earlier * 100 < total * 95, 'B', 'C')) AS value_class
FROM ranked

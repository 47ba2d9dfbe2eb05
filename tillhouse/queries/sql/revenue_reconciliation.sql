WITH fates AS (
    SELECT customer_id, purchase_amount_usd AS usd,
        CASE WHEN row_id IN (SELECT row_id FROM rejected_transactions) THEN 'rejected'
            WHEN row_id IN (SELECT row_id FROM fact_transactions) THEN 'fact'
            ELSE 'dropped' END AS fate
    FROM raw_transactions
)
SELECT customer_id, count(*) AS raw_rows, sum(usd)::BIGINT AS raw_usd,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    sum(if(fate = 'rejected', usd, 0))::BIGINT AS rejected_usd,
    count(*) FILTER (fate = 'dropped') AS dropped_rows,
    sum(if(fate = 'dropped', usd, 0))::BIGINT AS dropped_usd,
    count(*) FILTER (fate = 'fact') AS fact_rows,
    sum(if(fate = 'fact', usd, 0))::BIGINT AS fact_usd
FROM fates
GROUP BY customer_id

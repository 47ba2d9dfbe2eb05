SELECT customer_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM raw_transactions
GROUP BY customer_id
QUALIFY estimated_rows >= total_rows * 0.002::DOUBLE

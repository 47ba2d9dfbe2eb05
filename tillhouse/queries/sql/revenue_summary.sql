WITH totals AS (
    SELECT count(purchase_amount_usd) AS orders, sum(purchase_amount_usd) AS total,
        sign(total) * ((abs(total) * 200 + orders) // (2 * orders)) AS mean_cents,
        min(purchase_amount_usd)::BIGINT AS min_order, max(purchase_amount_usd)::BIGINT AS max_order
    FROM stored_facts
)
SELECT total::BIGINT AS total_revenue,
    (mean_cents::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS avg_order_value, min_order, max_order
FROM totals

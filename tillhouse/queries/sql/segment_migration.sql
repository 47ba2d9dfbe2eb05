SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share
FROM (
    SELECT coalesce(earlier.rfm_segment, 'New') AS from_segment, later.rfm_segment AS to_segment,
        count(*) AS customers, sum(coalesce(earlier.clv_proxy, 0))::BIGINT AS clv_before,
        sum(later.clv_proxy)::BIGINT AS clv_after
    FROM refresh_customer_features AS later
    LEFT JOIN customer_features AS earlier USING (customer_id)
    GROUP BY ALL
)

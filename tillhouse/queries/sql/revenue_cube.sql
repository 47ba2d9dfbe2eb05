SELECT region, category, season_name, count(*) AS purchases,
    coalesce(sum(purchase_amount_usd), 0)::BIGINT AS revenue,
    avg(purchase_amount_usd) AS avg_order_value, count(DISTINCT customer_sk) AS customers
FROM (
    SELECT * REPLACE (
        if(state IS NULL, 'Unknown', region) AS region, coalesce(category, 'Unknown') AS category,
        coalesce(season_name, 'Unknown') AS season_name
    )
    FROM described_facts
)
GROUP BY CUBE (region, category, season_name)

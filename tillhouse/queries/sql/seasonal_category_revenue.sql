WITH cells AS (
    SELECT DISTINCT category, unnest((SELECT list(season_sk) FROM stored_seasons)) AS season_sk
    FROM stored_products
    WHERE category IS NOT NULL
), revenues AS (
    SELECT category, season_sk, coalesce(sum(purchase_amount_usd), 0)::BIGINT AS revenue
    FROM cells LEFT JOIN described_facts USING (category, season_sk)
    GROUP BY ALL
)
SELECT category, season_sk, season_name, revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share,
    revenue - lag(revenue) OVER (PARTITION BY category ORDER BY sort_order, season_sk) AS change_usd
FROM revenues JOIN stored_seasons USING (season_sk)

SELECT *, sold / nullif(sum(sold) OVER (PARTITION BY item_purchased, category), 0) AS demand_share
FROM (
    SELECT item_purchased, category, size, color,
        count(*) FILTER (purchase_amount_usd >= 0) AS sold,
        count(*) FILTER (purchase_amount_usd < 0) AS refunded
    FROM described_facts
    WHERE purchase_amount_usd IS NOT NULL AND item_purchased || category IS NOT NULL
    GROUP BY ALL
)

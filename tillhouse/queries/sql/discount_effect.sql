WITH offers AS (
    SELECT category, discount_applied, promo_code_used, count(*) AS purchases,
        count(*) / sum(count(*)) OVER (PARTITION BY category) AS purchase_share,
        avg(purchase_amount_usd) AS avg_order_value, avg(review_rating) AS avg_rating
    FROM described_facts
    WHERE category IS NOT NULL AND discount_applied IS NOT NULL AND promo_code_used IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT offers.*, offers.avg_order_value / nullif(plain.avg_order_value, 0) AS order_value_ratio
FROM offers LEFT JOIN offers AS plain
    ON plain.category = offers.category AND NOT plain.discount_applied AND NOT plain.promo_code_used

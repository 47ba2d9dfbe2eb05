SELECT make_timestamp(epoch_us(purchased_at))::DATE AS purchase_day, region, count(*) AS purchases,
    sum(purchase_amount_usd)::BIGINT AS revenue
FROM normalized_purchases
WHERE source = 'feed' AND epoch_us(exported_at) - epoch_us(purchased_at) BETWEEN 0 AND 72 * 3600e6
GROUP BY ALL

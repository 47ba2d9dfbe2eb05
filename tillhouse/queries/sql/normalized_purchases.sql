-- Three sources of purchases side by side, normalized, with the first guard that each row breaks.
WITH purchases AS (
    SELECT 'history' AS source, * FROM raw_transactions
    UNION ALL BY NAME SELECT 'feed' AS source, * FROM feed_rows
    UNION ALL BY NAME SELECT 'combined' AS source, * FROM append_raw_batches
), flags AS (
    SELECT spelling, text = 'Yes' AS flag FROM normalized_text WHERE text IN ('Yes', 'No')
), normalized AS (
    SELECT * REPLACE (
        (SELECT text FROM normalized_text WHERE spelling = gender) AS gender,
        (SELECT text FROM normalized_text WHERE spelling = item_purchased) AS item_purchased,
        (SELECT text FROM normalized_text WHERE spelling = category) AS category,
        (SELECT text FROM normalized_text WHERE spelling = location) AS location,
        (SELECT text FROM normalized_text WHERE spelling = size) AS size,
        (SELECT text FROM normalized_text WHERE spelling = color) AS color,
        (SELECT text FROM normalized_text WHERE spelling = season) AS season,
        (SELECT text FROM normalized_text WHERE spelling = shipping_type) AS shipping_type,
        (SELECT text FROM normalized_text WHERE spelling = payment_method) AS payment_method,
        (SELECT text FROM normalized_text WHERE spelling = frequency_of_purchases)
            AS frequency_of_purchases,
        (SELECT flag FROM flags WHERE spelling = subscription_status) AS subscription_status,
        (SELECT flag FROM flags WHERE spelling = discount_applied) AS discount_applied,
        (SELECT flag FROM flags WHERE spelling = promo_code_used) AS promo_code_used,
        if(isnan(review_rating), NULL, review_rating) AS review_rating
    )
    FROM purchases
)
SELECT normalized.*,
    CASE WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 50 THEN '36-50'
        ELSE '51+' END AS age_group,
    coalesce(region, 'Other') AS region,
    CASE frequency_of_purchases WHEN 'Weekly' THEN 4 WHEN 'Bi-Weekly' THEN 3
        WHEN 'Fortnightly' THEN 3 WHEN 'Monthly' THEN 2 WHEN 'Every 3 Months' THEN 1
        WHEN 'Quarterly' THEN 1 ELSE 0 END AS freq_ordinal,
    CASE WHEN discount_applied IS NULL THEN 'discount_applied'
        WHEN promo_code_used IS NULL THEN 'promo_code_used'
        WHEN subscription_status IS NULL THEN 'subscription_status'
        WHEN category IS NULL THEN 'category'
        WHEN item_purchased IS NULL THEN 'item_purchased'
        WHEN location IS NULL THEN 'location' END AS broken_guard
FROM normalized LEFT JOIN state_regions ON state = location

WITH sides AS (
    SELECT false AS is_feed, * FROM raw_transactions
    UNION ALL BY NAME SELECT true AS is_feed, * FROM feed_rows
), texts AS (
    SELECT * REPLACE (if(isnan(review_rating), NULL, review_rating)::VARCHAR AS review_rating)
    FROM sides
), shares AS (
    SELECT column_name, coalesce(text, spelling) AS value,
        count(*) FILTER (NOT is_feed) / (SELECT count(*) FROM raw_transactions) AS of_raw,
        count(*) FILTER (is_feed) / (SELECT count(*) FROM feed_rows) AS of_feed
    FROM texts UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (
        gender, item_purchased, category, location, size, color, season, review_rating,
        subscription_status, shipping_type, discount_applied, promo_code_used, payment_method,
        frequency_of_purchases
    )) LEFT JOIN normalized_text USING (spelling)
    GROUP BY 1, 2
)
SELECT column_name, sum(if(value IS NULL, of_raw, 0)) AS raw_null_share,
    sum(if(value IS NULL, of_feed, 0)) AS feed_null_share,
    count(value) FILTER (of_raw = 0) AS new_values,
    count(value) FILTER (of_feed = 0) AS vanished_values,
    sum(abs(of_raw - of_feed)) / 2 AS distance
FROM shares
GROUP BY column_name

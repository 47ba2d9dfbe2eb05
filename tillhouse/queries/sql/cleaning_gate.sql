WITH purchases AS (
    SELECT *, count(review_rating) OVER (PARTITION BY category) AS category_ratings
    FROM normalized_purchases
    WHERE source = 'history'
), counts AS (
    SELECT count(*) - count(discount_applied) AS discount_applied,
        count(*) - count(promo_code_used) AS promo_code_used,
        count(*) - count(subscription_status) AS subscription_status,
        count(*) - count(category) AS category,
        count(*) - count(item_purchased) AS item_purchased,
        count(*) - count(location) AS location,
        count(*) - count(review_rating) AS missing_rating,
        count(*) FILTER (category IS NULL OR category_ratings = 0) AS unfilled_rating
    FROM purchases
)
SELECT *, violations > 0 AND check_name <> 'missing_rating' AS stops_load
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations)

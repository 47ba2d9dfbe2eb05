WITH figures AS (
    SELECT source, batch_id, count(*) AS distinct_rows,
        count(*) FILTER (
            discount_applied IS NULL OR promo_code_used IS NULL OR subscription_status IS NULL
        ) AS bad_flag_rows,
        count(*) - count(review_rating) AS missing_ratings
    FROM normalized_purchases
    GROUP BY ALL
), usual AS (
    SELECT distinct_rows AS total, bad_flag_rows AS flags, missing_ratings AS ratings
    FROM figures
    WHERE source = 'history'
)
SELECT batch_id, delivered_rows, distinct_rows, bad_flag_rows, missing_ratings,
    (SELECT bad_flag_rows * total > 3 * flags * distinct_rows FROM usual) AS flag_alert,
    (SELECT missing_ratings * total > 3 * ratings * distinct_rows FROM usual) AS rating_alert
FROM figures
JOIN (SELECT batch_id, count(*) AS delivered_rows FROM purchase_feed GROUP BY 1) USING (batch_id)
WHERE source = 'feed'

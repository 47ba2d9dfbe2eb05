SELECT category, count(*) AS purchases, count(*) - count(given_rating) AS missing_ratings,
    median(given_rating) AS median_rating, avg(given_rating) AS mean_before,
    avg(review_rating) AS mean_after
FROM kept_purchases
WHERE source = 'history'
GROUP BY category

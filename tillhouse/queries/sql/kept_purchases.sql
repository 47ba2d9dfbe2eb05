-- The rows of each source that pass cleaning, filled with that source's own medians.
SELECT * REPLACE (
    coalesce(review_rating, median(review_rating) OVER same_category) AS review_rating
), review_rating AS given_rating
FROM normalized_purchases
WHERE broken_guard IS NULL
WINDOW same_category AS (PARTITION BY source, category)
QUALIFY count(review_rating) OVER same_category > 0

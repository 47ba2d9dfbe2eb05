SELECT item_purchased, category, count(*) AS ratings, avg(review_rating) AS mean_rating,
    median(review_rating::DOUBLE) AS median_rating, avg((review_rating < 3)::INT) AS low_share,
    sum(sum(review_rating)) OVER same_category / sum(count(*)) OVER same_category AS category_mean
FROM described_facts
WHERE review_rating IS NOT NULL AND item_purchased || category IS NOT NULL
GROUP BY item_purchased, category
WINDOW same_category AS (PARTITION BY category)

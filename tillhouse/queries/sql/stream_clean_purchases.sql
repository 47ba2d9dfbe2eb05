SELECT row_id, batch_id,
    p.* EXCLUDE (row_id, batch_id, source, exported_at, purchased_at, broken_guard)
        REPLACE (coalesce(review_rating, median_rating) AS review_rating)
FROM normalized_purchases AS p LEFT JOIN category_rating_medians USING (category)
WHERE source = 'feed' AND broken_guard IS NULL
    AND coalesce(review_rating, median_rating) IS NOT NULL

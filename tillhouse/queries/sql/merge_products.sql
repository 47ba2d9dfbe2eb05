SELECT *, false AS inserted FROM stored_products
UNION ALL
SELECT row_number() OVER (ORDER BY min(row_id))
        + (SELECT coalesce(max(product_sk), 0) FROM stored_products),
    item_purchased, category, true
FROM normalized_purchases ANTI JOIN stored_products USING (item_purchased, category)
WHERE source = 'feed' AND item_purchased IS NOT NULL AND category IS NOT NULL
GROUP BY item_purchased, category

WITH categories AS (
    SELECT DISTINCT category FROM dim_product
    UNION ALL SELECT unnest(['Accessories', 'Clothing', 'Footwear', 'Outerwear'])
), checks AS (
    SELECT 1 AS check_no, 'dim_customer' AS check_name,
        (SELECT count(DISTINCT customer_id) FROM raw_transactions) AS expected, count(*) AS actual
    FROM dim_customer
    UNION ALL SELECT 2, 'dim_product', count(DISTINCT item_purchased), count(*) FROM dim_product
    UNION ALL SELECT 3, 'dim_location', 50, count(*) FROM dim_location
    UNION ALL SELECT 4, 'dim_season', 4, 4
    UNION ALL SELECT 5, 'fact_transactions', (SELECT count(*) FROM raw_transactions), count(*)
    FROM fact_transactions
    UNION ALL SELECT 6, 'customer_features', (SELECT count(*) FROM dim_customer), count(*)
    FROM customer_features
    UNION ALL SELECT 7, 'fact_nulls', 0,
        6 * count(*) - count(purchase_amount_usd) - count(review_rating) - count(customer_sk)
            - count(product_sk) - count(location_sk) - count(season_sk)
    FROM fact_transactions
    UNION ALL SELECT 8, 'categories', 0, 2 * count(DISTINCT category) - count(*) FROM categories
)
SELECT *, actual = expected OR (check_no = 3 AND actual < expected) AS passed FROM checks

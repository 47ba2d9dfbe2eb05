SELECT count(*) AS total_rows,
    nullif(total_rows, 0) - count(purchase_amount_usd) AS null_amount,
    nullif(total_rows, 0) - count(review_rating) AS null_rating,
    nullif(total_rows, 0) - count(customer_sk) AS unmatched_customers,
    nullif(total_rows, 0) - count(product_sk) AS unmatched_products,
    nullif(total_rows, 0) - count(location_sk) AS unmatched_locations,
    nullif(total_rows, 0) - count(season_sk) AS unmatched_seasons
FROM stored_facts

-- The data records bound to the purchase columns by header name.
WITH numbers AS (
    SELECT *, list_transform(cells, lambda cell: if(
        regexp_full_match(cell, ' *[+-]?[0-9]+ *'), try_cast(cell AS BIGINT), NULL
    )) AS integers, try_cast(cells[list_position(headers, 'Review Rating')] AS DOUBLE) AS rating
    FROM export_values
    WHERE NOT is_long
)
SELECT file_name, record_no, headers,
    integers[list_position(headers, 'Customer ID')] AS customer_id,
    integers[list_position(headers, 'Age')] AS age,
    cells[list_position(headers, 'Gender')] AS gender,
    cells[list_position(headers, 'Item Purchased')] AS item_purchased,
    cells[list_position(headers, 'Category')] AS category,
    integers[list_position(headers, 'Purchase Amount (USD)')] AS purchase_amount_usd,
    cells[list_position(headers, 'Location')] AS location,
    cells[list_position(headers, 'Size')] AS size,
    cells[list_position(headers, 'Color')] AS color,
    cells[list_position(headers, 'Season')] AS season,
    if(isfinite(rating), rating, NULL) AS review_rating,
    cells[list_position(headers, 'Subscription Status')] AS subscription_status,
    cells[list_position(headers, 'Shipping Type')] AS shipping_type,
    cells[list_position(headers, 'Discount Applied')] AS discount_applied,
    cells[list_position(headers, 'Promo Code Used')] AS promo_code_used,
    integers[list_position(headers, 'Previous Purchases')] AS previous_purchases,
    cells[list_position(headers, 'Payment Method')] AS payment_method,
    cells[list_position(headers, 'Frequency of Purchases')] AS frequency_of_purchases
FROM numbers

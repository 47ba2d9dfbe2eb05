WITH integers AS (
    SELECT file_name, sum(
        (list_contains(headers, 'Customer ID') AND customer_id IS NULL)::INT
        + (list_contains(headers, 'Purchase Amount (USD)') AND purchase_amount_usd IS NULL)::INT
        + (list_contains(headers, 'Previous Purchases') AND previous_purchases IS NULL)::INT
    )::BIGINT AS bad
    FROM export_purchases
    GROUP BY file_name
)
SELECT file_name, coalesce(array_to_string(list_sort(list_filter([
        'Customer ID', 'Age', 'Gender', 'Item Purchased', 'Category', 'Purchase Amount (USD)',
        'Location', 'Size', 'Color', 'Season', 'Review Rating', 'Subscription Status',
        'Shipping Type', 'Discount Applied', 'Promo Code Used', 'Previous Purchases',
        'Payment Method', 'Frequency of Purchases'
    ], lambda name: list_position(fields, name) IS NULL)), '|'), '') AS missing_headers,
    coalesce(bad, 0) AS bad_integers,
    CASE WHEN long_records > 0 THEN 'malformed' WHEN missing_headers <> '' THEN 'missing_headers'
        WHEN data_records = 0 THEN 'empty' WHEN bad > 0 THEN 'bad_integers'
        ELSE 'accepted' END AS verdict
FROM csv_scan
LEFT JOIN (SELECT file_name, fields FROM export_fields WHERE record_no = 0) USING (file_name)
LEFT JOIN integers USING (file_name)

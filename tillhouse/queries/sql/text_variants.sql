SELECT column_name, spelling AS raw_value, text AS normalized_value, count(*) AS row_count,
    count(*) OVER (PARTITION BY column_name, text) AS spellings
FROM raw_transactions UNPIVOT (spelling FOR column_name IN (
    gender, item_purchased, category, location, size, color, season, shipping_type,
    payment_method, frequency_of_purchases
)) JOIN normalized_text USING (spelling)
GROUP BY column_name, spelling, text

-- Every spelling in the history and the feed, stripped and title-cased.
WITH spellings AS (
    SELECT DISTINCT unnest([
        gender, item_purchased, category, location, size, color, season, subscription_status,
        shipping_type, discount_applied, promo_code_used, payment_method, frequency_of_purchases
    ]) AS spelling
    FROM (FROM raw_transactions UNION ALL BY NAME FROM purchase_feed)
)
SELECT spelling, coalesce(array_to_string(list_transform(
    regexp_extract_all(
        regexp_replace(spelling, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'),
        '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'
    ),
    lambda word: upper(word[1]) || lower(word[2:])
), ''), '') AS text
FROM spellings

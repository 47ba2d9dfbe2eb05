SELECT transaction_sk, customer_id, age_group, gender, subscription_status, item_purchased,
    category, state, region, season_name, purchase_amount_usd, review_rating, discount_applied,
    shipping_type
FROM described_facts

SELECT customer_id, last_purchase_at, transaction_count AS purchases, total_spend,
    r_score, f_score, m_score, rfm_segment
FROM segmented_customers
WHERE source = 'feed'

SELECT customer_id, place AS frequency_rank, r_score, f_score, m_score, rfm_segment
FROM segmented_customers
WHERE source = 'history'

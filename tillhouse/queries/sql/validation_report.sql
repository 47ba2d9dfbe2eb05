WITH fact_figures AS (
    SELECT count(*) AS facts, sum(purchase_amount_usd) AS total,
        sign(total) * ((abs(total) * 200 + facts) // (2 * facts)) AS mean_cents,
        min(purchase_amount_usd) AS smallest, max(purchase_amount_usd) AS largest
    FROM fact_transactions
), in_cents (section, label, cents) AS (
    SELECT 'row_counts', table_name, 100 * row_count FROM load_warehouse
    UNION ALL SELECT 'row_counts', 'raw.transactions', 100 * count(*) FROM raw_transactions
    UNION ALL SELECT 'row_counts', 'dim_season', 400
    UNION ALL SELECT 'fact_nulls', 'total_rows', 100 * facts FROM fact_figures
    UNION ALL
    SELECT 'fact_nulls', unnest([
        'null_amount', 'null_rating', 'unmatched_customers', 'unmatched_products',
        'unmatched_locations', 'unmatched_seasons'
    ]), if(facts > 0, 0, NULL)
    FROM fact_figures
    UNION ALL
    SELECT 'revenue', unnest(['total_revenue', 'avg_order_value', 'min_order', 'max_order']),
        unnest([100 * total, mean_cents, 100 * smallest, 100 * largest])
    FROM fact_figures
    UNION ALL SELECT 'products_per_category', category, 100 * count(*) FROM dim_product GROUP BY 2
    UNION ALL SELECT 'states_per_region', region, 100 * count(*) FROM dim_location GROUP BY 2
    UNION ALL
    SELECT 'segments', concat_ws('|', engagement_tier, churn_risk_tier, rfm_segment), 100 * n
    FROM segment_distribution
)
SELECT section, label, (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS figure FROM in_cents

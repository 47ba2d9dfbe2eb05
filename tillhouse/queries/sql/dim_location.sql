SELECT row_number() OVER (ORDER BY min(row_id)) AS location_sk, location AS state, region
FROM clean_transactions
GROUP BY location, region

-- The stored customers with their age group.
SELECT *, CASE WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 50 THEN '36-50'
    ELSE '51+' END AS age_group
FROM stored_customers

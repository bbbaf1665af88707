SELECT segment, window_days, contacts,
    count(*) AS deployment_count,
    100 * avg(response_flag) AS avg_response_rate,
    100 * avg(conversion_flag) AS avg_conversion_rate,
    avg(cents) / 100 AS avg_revenue,
    if(count(*) >= 1000, 'High', if(count(*) >= 100, 'Medium', 'Low')) AS confidence_level
FROM {{window_frequencies}}
GROUP BY segment, window_days, contacts
HAVING deployment_count >= 30

SELECT contacts_last_30d,
    count(*) AS deployment_count,
    count(DISTINCT client_id) AS unique_clients,
    round(10000 * sum(response_flag) / count(response_flag)) / 100 AS avg_response_rate,
    round(10000 * sum(conversion_flag) / count(conversion_flag)) / 100 AS avg_conversion_rate,
    round(sum(cents) / count(cents)) / 100 AS avg_revenue,
    -- The cast removes the float noise that could tip an exact half.
    round(stddev_samp(cents)::DECIMAL(30, 8))::BIGINT / 100 AS revenue_stddev,
    if(count(*) >= 1000, 'High', if(count(*) >= 100, 'Medium', 'Low')) AS confidence_level
FROM {{recent_frequencies}}
GROUP BY contacts_last_30d
HAVING deployment_count >= 30

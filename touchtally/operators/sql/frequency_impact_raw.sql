SELECT contacts_last_30d,
    count(tactic_id) AS deployments_count,
    avg(response_flag) AS avg_response_rate,
    avg(conversion_flag) AS avg_conversion_rate,
    avg(cents) / 100 AS avg_revenue,
    stddev_samp(cents) / 100 AS revenue_stddev
FROM {{last_548_days_frequencies}}
GROUP BY contacts_last_30d

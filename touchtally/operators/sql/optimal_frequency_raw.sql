SELECT channel, contacts_last_30d,
    count(tactic_id) AS sample_size,
    avg(response_flag) AS response_rate,
    avg(conversion_flag) AS conversion_rate,
    sum(cents) / count(cents) / 100 AS avg_revenue,
    stddev_samp(cents) / 100 AS revenue_std
FROM {{last_548_days_frequencies}}
GROUP BY channel, contacts_last_30d
HAVING sample_size >= 100

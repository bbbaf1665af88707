SELECT strftime(deployment_date, '%Y-%m') AS year_month, channel,
    count(tactic_id) AS deployments,
    count(DISTINCT client_id) AS unique_clients,
    avg(response_flag) AS response_rate,
    avg(conversion_flag) AS conversion_rate,
    sum(cents) / 100 AS total_revenue
FROM {{last_548_days}}
GROUP BY year_month, channel

SELECT strftime(deployment_date, '%Y-%m') AS year_month, channel,
    count(*) AS deployments,
    count(DISTINCT client_id) AS unique_clients,
    count(*) FILTER (response_flag = 1) AS responses,
    count(*) FILTER (conversion_flag = 1) AS conversions,
    coalesce(sum(round(revenue * 100)), 0) / 100 AS total_revenue,
    max(max(file_name)) OVER (PARTITION BY year_month) >= 'deployments_2026-01' AS refreshed
FROM (SELECT file_name, unnest(deployment) FROM {{parsed_lines}} WHERE is_data)
WHERE deployment_date BETWEEN DATE '2024-07-20' AND DATE '2026-01-20'
GROUP BY year_month, channel

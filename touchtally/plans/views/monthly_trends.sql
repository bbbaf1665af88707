WITH months AS (
    SELECT left(string(trunc(deployment_date, 'month')), 7) AS year_month, channel,
        count(*) AS deployments,
        count(DISTINCT client_id) AS unique_clients,
        round(10000 * sum(response_flag) / count(*)) / 100 AS response_rate,
        round(10000 * sum(conversion_flag) / count(*)) / 100 AS conversion_rate,
        sum(cents) / 100 AS total_revenue
    FROM in_period
    GROUP BY trunc(deployment_date, 'month'), channel
)
SELECT *,
    round(10000 * (deployments - prev_month_deployments) / prev_month_deployments) / 100 AS deployment_growth_pct
FROM (
    SELECT *, lag(deployments) OVER (PARTITION BY channel ORDER BY year_month) AS prev_month_deployments FROM months
)

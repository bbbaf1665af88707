WITH used AS {{known_client_deployments}},
days AS (SELECT DISTINCT client_id, deployment_date FROM used)
SELECT channel,
    ((used.deployment_date - days.deployment_date) // 7)::INTEGER AS gap_weeks,
    count(*) AS deployments,
    count(*) FILTER (response_flag = 1) AS responses,
    count(*) FILTER (conversion_flag = 1) AS conversions,
    100 * responses / count(*) AS response_rate,
    100 * conversions / count(*) AS conversion_rate
FROM used ASOF LEFT JOIN days
    ON used.client_id = days.client_id AND used.deployment_date > days.deployment_date
GROUP BY channel, gap_weeks

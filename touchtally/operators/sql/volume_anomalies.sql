WITH volumes AS (
    SELECT channel, deployment_date, count(*) AS contacts FROM {{recent_deployments}} GROUP BY ALL
), days AS (
    SELECT channel,
        unnest(generate_series(min(deployment_date), DATE '2026-01-20', INTERVAL 1 DAY))::DATE AS report_date
    FROM volumes
    GROUP BY channel
), filled AS (
    SELECT days.*, coalesce(contacts, 0) AS deployments
    FROM days LEFT JOIN volumes ON days.channel IS NOT DISTINCT FROM volumes.channel AND report_date = deployment_date
), windows AS (
    SELECT *, list(deployments::DOUBLE) OVER earlier AS volumes, [v FOR v IN volumes IF v > 0] AS active
    FROM filled
    WINDOW earlier AS (
        PARTITION BY channel, dayofweek(report_date) ORDER BY report_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
), baselines AS (
    SELECT *, if(len(active) > 2, active, volumes) AS baseline, list_median(baseline) AS usual,
        2 * abs(sqrt(deployments + 1) - sqrt(usual + 1)) >= 4 AS beyond_chance
    FROM windows
    WHERE len(volumes) = 8
)
SELECT channel, report_date, deployments,
    usual AS usual_deployments,
    (deployments - usual) / greatest(1.4826 * list_mad(baseline), sqrt(usual), 1) AS deviations,
    CASE
        WHEN deviations <= -4 OR beyond_chance AND deployments <= usual * 0.1::DOUBLE THEN 'drop'
        WHEN deviations >= 4 OR beyond_chance AND deployments >= usual * 2 THEN 'spike'
        ELSE 'normal'
    END AS finding
FROM baselines

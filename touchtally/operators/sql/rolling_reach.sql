WITH used AS {{known_client_deployments}},
calendar AS (
    SELECT channel,
        unnest(generate_series(DATE '2024-07-20', DATE '2026-01-20', INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT DISTINCT channel FROM used)
), in_window AS (
    SELECT channel, client_id, deployment_date + unnest(range(31))::INTEGER AS report_date FROM used
)
SELECT calendar.channel, calendar.report_date,
    count(client_id) AS contacts,
    count(DISTINCT client_id) AS reach,
    contacts / nullif(reach, 0) AS contacts_per_client
FROM calendar LEFT JOIN in_window
    ON calendar.channel IS NOT DISTINCT FROM in_window.channel AND calendar.report_date = in_window.report_date
GROUP BY calendar.channel, calendar.report_date

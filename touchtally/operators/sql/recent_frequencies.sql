-- Recent deployments with the client's other contacts in each trailing window.
SELECT *,
    count(*) OVER (timeline RANGE INTERVAL 30 DAYS PRECEDING) - 1 AS contacts_last_30d,
    count(*) OVER (timeline RANGE INTERVAL 60 DAYS PRECEDING) - 1 AS contacts_last_60d,
    count(*) OVER (timeline RANGE INTERVAL 90 DAYS PRECEDING) - 1 AS contacts_last_90d
FROM {{recent_deployments}}
WINDOW timeline AS (PARTITION BY client_id ORDER BY deployment_date)

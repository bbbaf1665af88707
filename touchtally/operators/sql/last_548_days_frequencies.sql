-- The deployments of the unrounded reports with their 30-day frequency.
SELECT *,
    count(*) OVER (PARTITION BY client_id ORDER BY deployment_date RANGE INTERVAL 30 DAYS PRECEDING) - 1
        AS contacts_last_30d
FROM {{last_548_days}}

SELECT *, {others[30]} AS contacts_last_30d
FROM (
    SELECT client_id, unix_date(deployment_date) AS day, channel,
        {measures}
    FROM in_period
    GROUP BY client_id, deployment_date, channel
)

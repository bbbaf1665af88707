WITH weighing AS (
    SELECT client_id, deployment_date, deployment_date + unnest(range(91))::INTEGER AS day
    FROM {{known_client_deployments}}
), overloaded AS (
    SELECT client_id, day, count(*) AS in_window, count(*) FILTER (deployment_date = day) AS on_day
    FROM weighing
    WHERE day <= DATE '2026-01-20'
    GROUP BY client_id, day
    HAVING in_window >= 10
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY client_id ORDER BY day))::INTEGER AS run FROM overloaded
)
SELECT client_id, min(day) AS start_date, max(day) AS end_date,
    max(in_window) AS peak_contacts, sum(on_day)::BIGINT AS contacts_during
FROM runs
GROUP BY client_id, run

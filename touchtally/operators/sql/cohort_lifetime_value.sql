WITH used AS (
    SELECT *, date_trunc('month', min(deployment_date) OVER (PARTITION BY client_id))::DATE AS cohort
    FROM {{known_client_deployments}}
), calendar AS (
    SELECT *, unnest(range(date_diff('month', cohort, DATE '2026-01-20') + 1))::INTEGER AS months_since
    FROM (SELECT cohort, count(DISTINCT client_id) AS cohort_clients FROM used GROUP BY cohort)
)
SELECT strftime(calendar.cohort, '%Y-%m') AS cohort_month, months_since, cohort_clients,
    count(DISTINCT client_id) AS contacted_clients,
    count(DISTINCT client_id) FILTER (conversion_flag = 1) AS converting_clients,
    coalesce(sum(cents), 0) / 100 AS revenue,
    sum(coalesce(sum(cents), 0)) OVER (PARTITION BY calendar.cohort ORDER BY months_since)
        / 100 / cohort_clients AS lifetime_value
FROM calendar LEFT JOIN used
    ON used.cohort = calendar.cohort AND date_diff('month', used.cohort, deployment_date) = months_since
GROUP BY calendar.cohort, months_since, cohort_clients

WITH used AS (
    SELECT *, min(deployment_date) OVER (PARTITION BY client_id) AS started FROM {{known_client_deployments}}
), clients AS (
    SELECT min(segment) FILTER (deployment_date = started) AS segment,
        min(conversion_date)
            FILTER (conversion_flag = 1 AND conversion_date BETWEEN started AND DATE '2026-01-20') AS won,
        (coalesce(won, DATE '2026-01-20') - started)::INTEGER AS duration_days
    FROM used
    GROUP BY client_id, started
), endings AS (
    SELECT segment, duration_days,
        (sum(count(*)) OVER (PARTITION BY segment ORDER BY duration_days DESC))::BIGINT AS at_risk,
        count(won) AS converted,
        count(*) - count(won) AS censored
    FROM clients
    GROUP BY segment, duration_days
)
SELECT *, product(1 - converted / at_risk) OVER (PARTITION BY segment ORDER BY duration_days) AS survival
FROM endings

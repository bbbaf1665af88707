WITH RECURSIVE plans AS (
    SELECT client_id, deployment_date, count(*) AS planned,
        count(*) FILTER (conversion_flag = 1) AS conversions, sum(cents) AS cents,
        row_number() OVER (PARTITION BY client_id ORDER BY deployment_date) AS step
    FROM {{known_client_deployments}}
    GROUP BY client_id, deployment_date
), decided AS (
    SELECT client_id, unnest([2, 3, 4, 6]) AS cap, 0::BIGINT AS step, 0::BIGINT AS allowed, []::DATE[] AS sent
    FROM plans
    WHERE step = 1
    UNION ALL
    SELECT client_id, cap, step, granted, sent || repeat([deployment_date], granted)
    FROM (
        SELECT plans.*, cap, sent,
            least(planned, cap - len([d FOR d IN sent IF d >= deployment_date - 30])) AS granted
        FROM decided JOIN plans ON plans.client_id = decided.client_id AND plans.step = decided.step + 1
    )
)
SELECT cap,
    sum(planned)::BIGINT AS deployments,
    sum(planned - allowed)::BIGINT AS suppressed,
    100 * suppressed / sum(planned) AS suppressed_pct,
    count(DISTINCT client_id) FILTER (allowed < planned) AS capped_clients,
    sum(conversions * (planned - allowed) / planned) AS conversions_at_risk,
    coalesce(sum(cents * (planned - allowed) / planned), 0) / 100 AS revenue_at_risk
FROM decided JOIN plans USING (client_id, step)
GROUP BY cap

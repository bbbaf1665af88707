WITH converted AS MATERIALIZED (
    SELECT row_number() OVER () AS id, client_id, conversion_date, cents
    FROM {{known_client_deployments}}
    WHERE conversion_flag = 1 AND conversion_date IS NOT NULL
), steps AS (
    SELECT id, coalesce(channel, '(unknown)') AS step, min(deployment_date) AS first_touch
    FROM converted JOIN {{known_client_deployments}} AS touches USING (client_id)
    WHERE converted.conversion_date - deployment_date BETWEEN 0 AND 30
    GROUP BY id, step
), paths AS (
    SELECT id, cents, string_agg(step, ' > ' ORDER BY first_touch, step) AS path, count(step)::INTEGER AS channels
    FROM converted LEFT JOIN steps USING (id)
    GROUP BY id, cents
)
SELECT path, channels, count(*) AS conversions, coalesce(sum(cents), 0) / 100 AS total_revenue
FROM paths
GROUP BY path, channels

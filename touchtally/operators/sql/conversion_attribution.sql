WITH used AS {{known_client_deployments}},
conversions AS MATERIALIZED (
    SELECT row_number() OVER () AS id, client_id, channel, conversion_date, coalesce(cents, 0) AS cents
    FROM used
    WHERE conversion_flag = 1 AND conversion_date IS NOT NULL
), touches AS (
    SELECT id, c.cents,
        if(t.client_id IS NULL, c.channel, t.channel) AS channel,
        coalesce(t.deployment_date, c.conversion_date) AS day
    FROM conversions c LEFT JOIN used t
        ON t.client_id = c.client_id AND t.deployment_date BETWEEN c.conversion_date - 30 AND c.conversion_date
), credited AS (
    SELECT 'linear' AS model, * FROM touches
    UNION ALL SELECT 'first_touch', * FROM touches QUALIFY day = min(day) OVER (PARTITION BY id)
    UNION ALL SELECT 'last_touch', * FROM touches QUALIFY day = max(day) OVER (PARTITION BY id)
)
SELECT model, channel, fsum(part) AS attributed_conversions, fsum(part * cents) / 100 AS attributed_revenue
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY model, id) AS part FROM credited)
GROUP BY model, channel

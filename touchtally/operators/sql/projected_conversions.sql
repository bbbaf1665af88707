WITH contacts AS (
    SELECT channel, deployment_date, least(DATE '2026-01-20' - deployment_date, 90) AS age,
        if(conversion_flag = 1 AND conversion_date - deployment_date BETWEEN 0 AND age,
            conversion_date - deployment_date, NULL) AS delay
    FROM {{recent_deployments}}
), matured AS (
    SELECT *, (
        SELECT avg((settled.delay <= contacts.age)::INTEGER)
        FROM contacts AS settled
        WHERE settled.age = 90 AND settled.channel IS NOT DISTINCT FROM contacts.channel
    ) AS arrived
    FROM contacts
)
SELECT strftime(deployment_date, '%Y-%m') AS year_month, channel,
    count(*) AS deployments,
    count(delay) AS conversions,
    avg(arrived) AS maturity,
    conversions / nullif(maturity, 0) AS projected_conversions,
    100 * projected_conversions / count(*) AS projected_conversion_rate
FROM matured
GROUP BY year_month, channel

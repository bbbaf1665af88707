WITH used AS {{recent_deployments}},
delays AS (
    SELECT channel, offer_type, 'response' AS outcome, (response_date - deployment_date)::INTEGER AS delay
    FROM used WHERE response_flag = 1
    UNION ALL
    SELECT channel, offer_type, 'conversion', (conversion_date - deployment_date)::INTEGER
    FROM used WHERE conversion_flag = 1
), groups AS (
    SELECT channel, offer_type, outcome, count(*) AS outcomes, list(delay ORDER BY delay) AS sorted
    FROM delays
    WHERE delay >= 0
    GROUP BY channel, offer_type, outcome
)
SELECT channel, offer_type, outcome, outcomes,
    sorted[(outcomes * 50 + 99) // 100] AS p50_days,
    sorted[(outcomes * 90 + 99) // 100] AS p90_days,
    sorted[(outcomes * 99 + 99) // 100] AS p99_days,
    sorted[outcomes] AS max_days
FROM groups

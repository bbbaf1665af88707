WITH creatives AS (
    SELECT campaign_id, creative_id, count(*) AS deployments, count(*) FILTER (response_flag = 1) AS responses
    FROM {{recent_deployments}}
    GROUP BY campaign_id, creative_id
)
SELECT *,
    100 * responses / deployments AS response_rate,
    (
        SELECT 100 * sum(rest.responses) / sum(rest.deployments)
        FROM creatives rest
        WHERE rest.campaign_id IS NOT DISTINCT FROM own.campaign_id
            AND rest.creative_id IS DISTINCT FROM own.creative_id
    ) AS rest_response_rate,
    (rank() OVER (PARTITION BY campaign_id ORDER BY responses / deployments DESC))::INTEGER AS response_rank,
    if(deployments >= 1000, 'High', if(deployments >= 100, 'Medium', 'Low')) AS confidence_level
FROM creatives own
WHERE deployments >= 30

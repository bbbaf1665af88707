WITH rated AS (
    SELECT campaign_id, (conversion_flag IS NOT DISTINCT FROM 1)::INTEGER AS converted,
        avg(converted) OVER (PARTITION BY channel, segment, least(contacts_last_30d, 5)) AS chance
    FROM {{recent_frequencies}}
)
SELECT campaign_id,
    count(*) AS deployments,
    sum(converted)::BIGINT AS conversions,
    100 * avg(converted) AS conversion_rate,
    sum(chance) AS expected_conversions,
    (conversions + 10) / (expected_conversions + 10) AS conversion_index
FROM rated
GROUP BY campaign_id

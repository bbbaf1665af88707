WITH advice AS (
    SELECT channel, min(optimal_contacts_per_30d) AS recommended_contacts
    FROM {{frequency_recommendation}}
    GROUP BY channel
), judged AS (
    SELECT d.*, recommended_contacts, contacts_last_30d > recommended_contacts AS is_excess
    FROM {{recent_frequencies}} d JOIN advice ON d.channel IS NOT DISTINCT FROM advice.channel
)
SELECT campaign_id, channel, recommended_contacts,
    count(*) AS deployments,
    count(*) FILTER (is_excess) AS excess_deployments,
    count(DISTINCT client_id) FILTER (is_excess) AS excess_clients,
    count(*) FILTER (is_excess AND conversion_flag = 1) AS excess_conversions,
    coalesce(sum(cents) FILTER (is_excess), 0) / 100 AS excess_revenue
FROM judged
GROUP BY campaign_id, channel, recommended_contacts

SELECT grouping(campaign_id, channel, offer_type)::INTEGER AS rollup_level, campaign_id, channel, offer_type,
    count(*) AS deployments,
    count(DISTINCT client_id) AS unique_clients,
    count(*) FILTER (response_flag = 1) AS responses,
    count(*) FILTER (conversion_flag = 1) AS conversions,
    coalesce(sum(cents), 0) / 100 AS total_revenue,
    100 * conversions / count(*) AS conversion_rate
FROM {{recent_deployments}}
GROUP BY CUBE (campaign_id, channel, offer_type)
HAVING count(*) > 0

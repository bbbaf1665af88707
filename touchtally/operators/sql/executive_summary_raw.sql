SELECT count(*) AS total_deployments,
    count(DISTINCT [client_id]) AS unique_clients,
    count(DISTINCT [campaign_id]) AS total_campaigns,
    100 * avg(response_flag) AS overall_response_rate,
    100 * avg(conversion_flag) AS overall_conversion_rate,
    sum(cents) / 100 AS total_revenue
FROM {{last_548_days}}

SELECT campaign_id, campaign_name, channel, offer_type,
    count(tactic_id) AS total_deployments,
    count(DISTINCT client_id) AS unique_clients,
    sum(response_flag)::BIGINT AS total_responses,
    sum(conversion_flag)::BIGINT AS total_conversions,
    sum(cents) / 100 AS total_revenue,
    avg(cents) / 100 AS avg_revenue_per_deployment,
    100 * total_responses / nullif(total_deployments, 0) AS response_rate,
    100 * total_conversions / nullif(total_deployments, 0) AS conversion_rate,
    100 * total_conversions / nullif(total_responses, 0) AS response_to_conversion_rate,
    avg(response_date - deployment_date) FILTER (response_flag = 1) AS avg_days_to_response,
    avg(conversion_date - deployment_date) FILTER (conversion_flag = 1) AS avg_days_to_conversion
FROM {{last_548_days}}
GROUP BY campaign_id, campaign_name, channel, offer_type

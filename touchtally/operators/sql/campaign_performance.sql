SELECT campaign_id, campaign_name, channel, offer_type,
    count(DISTINCT tactic_id) AS total_deployments,
    count(DISTINCT client_id) AS unique_clients,
    sum(response_flag)::BIGINT AS total_responses,
    sum(conversion_flag)::BIGINT AS total_conversions,
    sum(cents) / 100 AS total_revenue,
    round(10000 * total_responses / count(*)) / 100 AS response_rate,
    round(10000 * total_conversions / count(*)) / 100 AS conversion_rate,
    round(10000 * total_conversions / nullif(total_responses, 0)) / 100 AS response_to_conversion_rate,
    round(sum(cents) / count(cents)) / 100 AS avg_revenue_per_deployment,
    round(sum(cents) / nullif(unique_clients, 0)) / 100 AS revenue_per_client,
    round(10 * sum(response_days) / count(response_days)) / 10 AS avg_days_to_response,
    round(10 * sum(conversion_days) / count(conversion_days)) / 10 AS avg_days_to_conversion
FROM (
    SELECT *,
        if(response_flag = 1, response_date - deployment_date, NULL) AS response_days,
        if(conversion_flag = 1, conversion_date - deployment_date, NULL) AS conversion_days
    FROM {{recent_deployments}}
)
GROUP BY campaign_id, campaign_name, channel, offer_type
